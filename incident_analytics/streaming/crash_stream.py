"""Streaming crash load: keeps the accidents table and running counts current
while the raw export arrives in file order.

Each micro-batch (``foreachBatch``) is handled as a small batch load:

1. valid lines are typed and reduced to the first line per id within the
   micro-batch (a grouped aggregate, so a hot id is reduced before the shuffle);
2. ids already kept by earlier micro-batches, or stored in ``accidents`` before,
   are removed with an anti-join; only the ranges of ids that the micro-batch
   touches are read, and rows are written in id order so that Parquet can skip
   the others;
3. the survivors, with the weather id of their day (null when the day has no
   weather), are appended to ``crash_firsts`` under the micro-batch's id;
4. from exactly those committed rows, crashes with weather are appended to
   ``accidents`` and per-day and per-borough count deltas to their tables.

Every append is keyed by the micro-batch id and refused when already
committed, and step 4 reads back what step 3 committed, so a restart that
replays a micro-batch neither loses nor repeats lines.  Structured Streaming's
checkpoint keeps the source position.  Lines must arrive in file order: a
re-send never replaces an id already kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.operators.dedup import first_per_key
from incident_analytics.operators.joins import join_dimension
from incident_analytics.operators.validate import street_name, valid_lines, with_casualties
from incident_analytics.sources.store import TableStore
from incident_analytics.sources.tables import ACCIDENTS_SCHEMA, conform

FIRSTS = "crash_firsts"
DAILY_DELTAS = "daily_count_deltas"
BOROUGH_DELTAS = "borough_count_deltas"
ACCIDENTS = "accidents"
WEATHER = "weather"

ID_RANGE = 100_000
MAX_RANGES = 100

FIRSTS_SCHEMA = T.StructType(
    [T.StructField("src_order", T.LongType())] + list(ACCIDENTS_SCHEMA.fields)
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("crash_date", T.DateType()),
        T.StructField("crashes", T.LongType()),
        T.StructField("serious", T.LongType()),
    ]
)
BOROUGH_SCHEMA = T.StructType(
    [
        T.StructField("borough", T.StringType()),
        T.StructField("crashes", T.LongType()),
        T.StructField("serious", T.LongType()),
    ]
)


def create_stream_tables(store: TableStore) -> None:
    """The stream's own tables (the accidents and weather tables must exist)."""
    store.create(FIRSTS, FIRSTS_SCHEMA)
    store.create(DAILY_DELTAS, DAILY_SCHEMA)
    store.create(BOROUGH_DELTAS, BOROUGH_SCHEMA)


def _near_ids(lines: DataFrame) -> Column:
    """Whether ``accident_id`` lies in a range that ``lines`` has ids in.  Ids are cut
    into ``ID_RANGE`` long ranges; a micro-batch that touches more than
    ``MAX_RANGES`` reads all ids between its first and last."""
    ranges = lines.select(F.floor(F.col("accident_id") / ID_RANGE).alias("n")).where("n IS NOT NULL")
    numbers = sorted(r.n for r in ranges.distinct().limit(MAX_RANGES + 1).collect())
    column = F.col("accident_id")
    if len(numbers) > MAX_RANGES:
        low, high = lines.agg(F.min("accident_id"), F.max("accident_id")).head()
        return column.between(low, high)
    near = F.lit(False)
    for n in numbers:
        near = near | column.between(n * ID_RANGE, (n + 1) * ID_RANGE - 1)
    return near


def _new_firsts(lines: DataFrame, store: TableStore) -> DataFrame:
    valid = with_casualties(valid_lines(lines)).withColumn(
        "accident_id", F.col("collision_id").try_cast("bigint")
    )
    firsts = first_per_key(valid.drop("collision_id", "reason"), "accident_id")
    firsts = firsts.checkpoint()
    near = _near_ids(firsts)
    for table in (FIRSTS, ACCIDENTS):
        seen = store.read(table).select("accident_id").where(near)
        firsts = firsts.join(seen, "accident_id", "left_anti")
    fresh = firsts.sortWithinPartitions("accident_id")
    days = store.read(WEATHER).select(F.col("date").alias("crash_date"), "weather_id")
    linked = join_dimension(fresh, days, "crash_date", "left")
    return linked.select(
        "src_order",
        "accident_id",
        "crash_datetime",
        "crash_date",
        "borough",
        "zip_code",
        "latitude",
        "longitude",
        street_name(F.col("on_street_name"), F.col("off_street_name")).alias("street_name"),
        F.lit("ON_STREET").alias("street_type"),
        "num_injuries",
        "num_deaths",
        "severity",
        "weather_id",
    )


def _counts(firsts: DataFrame, key: str) -> DataFrame:
    return firsts.groupBy(key).agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if(F.col("severity") == 1).alias("serious")
    )


def process_micro_batch(store: TableStore, lines: DataFrame, micro_batch_id: int) -> None:
    """Loads one micro-batch of raw lines; safe to call again with the same id."""
    bid = f"stream-{micro_batch_id}"
    if not store.is_committed(FIRSTS, bid):
        store.append(FIRSTS, _new_firsts(lines, store), bid)
    kept = store.read(FIRSTS, batch_id=bid)
    if not store.is_committed(ACCIDENTS, bid):
        store.append(ACCIDENTS, conform(kept.where(F.col("weather_id").isNotNull()), ACCIDENTS_SCHEMA), bid)
    if not store.is_committed(DAILY_DELTAS, bid):
        store.append(DAILY_DELTAS, _counts(kept, "crash_date"), bid)
    if not store.is_committed(BOROUGH_DELTAS, bid):
        store.append(BOROUGH_DELTAS, _counts(kept, "borough"), bid)
    for table in (FIRSTS, ACCIDENTS, DAILY_DELTAS, BOROUGH_DELTAS):
        store.merge_batches(table)


def start_crash_stream(
    spark: SparkSession,
    store: TableStore,
    source_folder: str,
    checkpoint: str,
    schema: T.StructType,
    files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Starts the streaming load of Parquet crash lines arriving in
    ``source_folder``; returns the running ``StreamingQuery``."""
    create_stream_tables(store)
    lines = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_folder)
    )
    writer = (
        lines.writeStream.foreachBatch(lambda df, i: process_micro_batch(store, df, i))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_accidents(store: TableStore) -> DataFrame:
    """Accidents rows appended by the stream (stored rows excluded)."""
    return store.read(ACCIDENTS, include_base=False)


def daily_counts(store: TableStore) -> DataFrame:
    """Current per-day crash and serious counts: the sum of all committed deltas."""
    return (
        store.read(DAILY_DELTAS)
        .groupBy("crash_date")
        .agg(F.sum("crashes").cast("bigint").alias("crashes"), F.sum("serious").cast("bigint").alias("serious"))
    )


def borough_totals(store: TableStore) -> DataFrame:
    """Current per-borough crash and serious totals (null borough is a group)."""
    return (
        store.read(BOROUGH_DELTAS)
        .groupBy("borough")
        .agg(F.sum("crashes").cast("bigint").alias("crashes"), F.sum("serious").cast("bigint").alias("serious"))
    )
