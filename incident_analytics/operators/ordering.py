"""Positions and running values along one global order, without a single task.

A window with an ORDER BY but no PARTITION BY runs in one task.  Instead the
rows are range-partitioned on the order (Spark samples the boundaries), sorted
within each partition, and numbered within their partition; a table with one
row per partition (so its size is bounded by the partition count, not by the
data) carries each partition's offset or running value and is broadcast back.
The order columns must give a total order (append a unique id).  The
numbered rows are checkpointed to the shared folder before they are used
twice: range boundaries are sampled per shuffle, so two evaluations of the
same plan could otherwise cut the order at different places, and a lost
executor must not be able to renumber rows that were already counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_numbered(
    df: DataFrame, order: list[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Rows with ``_part`` (range partition index, increasing along the order)
    and ``_idx`` (0-based position within the partition)."""
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    numbered = (
        ranged.withColumn("_mid", mid)
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
        .drop("_mid")
    )
    return numbered.checkpoint(eager=True)


def with_position(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds the 1-based ``name`` of each row along ``order``."""
    ranged = range_numbered(df, order, num_partitions)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_off") + F.col("_idx") + 1)
        .drop("_part", "_idx", "_off")
    )


def with_running_max_before(
    df: DataFrame,
    order: list[Column | str],
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = the largest ``value`` among rows strictly earlier in
    ``order`` (null for the first row)."""
    ranged = range_numbered(df, order, num_partitions)
    part_max = ranged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_pmax").over(before).alias("_carry"))
    inside = Window.partitionBy("_part").orderBy("_idx").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ranged.withColumn("_inside", F.max(value).over(inside))
        .join(F.broadcast(carried), "_part")
        .withColumn(name, F.greatest("_carry", "_inside"))
        .drop("_part", "_idx", "_carry", "_inside")
    )


def with_running_sum_before(
    df: DataFrame,
    order: list[Column | str],
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name`` = the sum of ``value`` over the rows strictly earlier in ``order``
    (0 for the first row)."""
    ranged = range_numbered(df, order, num_partitions)
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_psum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("_part", F.coalesce(F.sum("_psum").over(before), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy("_part").orderBy("_idx").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(F.broadcast(carried), "_part")
        .withColumn(name, F.col("_carry") + F.col("_inside"))
        .drop("_part", "_idx", "_carry", "_inside")
    )
