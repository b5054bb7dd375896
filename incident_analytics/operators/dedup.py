"""First row per key in source order.

"First" is decided by an order column (the export's line position), never by
whichever copy a shuffle happens to deliver first.  The work is a grouped
aggregate: each task reduces its own copies of a key to one before the
shuffle, so a key repeated across a third of the input still sends at most one
row per task to its reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame,
    key,
    order: str = "src_order",
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` (which must be
    unique), all columns kept.  ``count_as`` adds the number of rows per key."""
    key_col = F.col(key) if isinstance(key, str) else key
    key_name = key if isinstance(key, str) else "_key"
    payload = [c for c in df.columns if c not in (order, key_name)]
    aggs = [F.min(F.struct(F.col(order), *[F.col(c) for c in payload])).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    g = df.groupBy(key_col.alias(key_name)).agg(*aggs)
    cols = [F.col(key_name), F.col(f"_first.{order}").alias(order)]
    cols += [F.col(f"_first.`{c}`").alias(c) for c in payload]
    if count_as:
        cols.append(F.col(count_as))
    return g.select(*cols)
