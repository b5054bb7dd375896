"""Loads: the weather feed and the crash export into the stored tables.

``ingest_weather`` turns the feed into one new row per day with ids that
continue the stored ones; ``ingest_crashes`` validates, deduplicates, labels,
optionally bounds by year, and weather-links the crash export.  Both
append through ``TableStore`` so a batch becomes visible whole or not at all,
and both refuse a batch that would break the tables' keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.sql_fragments import date_of, number_of, tok
from incident_analytics.operators.joins import join_dimension
from incident_analytics.operators.validate import street_name
from incident_analytics.plans.crash_export import (
    _D,
    _DEAD,
    _INJ,
    _LAT,
    _LON,
    _REASON,
    _SEV,
    _TS,
    first_valid_crashes,
    link_weather,
)
from incident_analytics.plans.reports import load_audit
from incident_analytics.plans.weather import assign_weather_ids, first_readings, max_weather_id
from incident_analytics.session import fresh_folder
from incident_analytics.sources.store import TableStore
from incident_analytics.sources.tables import (
    ACCIDENTS_SCHEMA,
    CRASH_RECORDS,
    CRASH_REPORTS,
    WEATHER_DAYS,
    WEATHER_READINGS,
    WEATHER_SCHEMA,
    conform,
    read_table,
    table_path,
)
from incident_analytics.sources.weather_feed import parse_weather_readings

WEATHER = "weather"
ACCIDENTS = "accidents"


class ConstraintViolation(RuntimeError):
    """A batch breaks a key, not-null or reference rule; nothing was appended."""


@dataclass
class LoadResult:
    rows: int
    batch: DataFrame


# --- tables --------------------------------------------------------------------------------

def create_tables(
    spark: SparkSession,
    root: str,
    weather_base: str | None = None,
    accidents_base: str | None = None,
) -> TableStore:
    """The weather and accidents tables below ``root``, created when absent.
    Optional base snapshots hold rows stored by earlier loads."""
    store = TableStore(spark, root)
    store.create(WEATHER, WEATHER_SCHEMA, [weather_base] if weather_base else [])
    store.create(ACCIDENTS, ACCIDENTS_SCHEMA, [accidents_base] if accidents_base else [])
    return store


def store_over(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    """A fresh store in the shared folder whose tables start from the stored
    tables of ``data_dir`` (read in place, never copied or changed)."""
    return create_tables(
        spark,
        fresh_folder(spark, name),
        weather_base=table_path(data_dir, WEATHER_DAYS),
        accidents_base=table_path(data_dir, CRASH_RECORDS),
    )


def create_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates the tables over the stored data and lists them with their row counts."""
    store = store_over(spark, data_dir, "tables")
    rows = []
    for name in (WEATHER, ACCIDENTS):
        rows.append((name, store.schema(name).simpleString(), store.read(name).count()))
    return spark.createDataFrame(rows, "table STRING, schema STRING, rows BIGINT")


# --- weather -------------------------------------------------------------------------------

def prepare_weather_batch(feed: DataFrame, stored_weather: DataFrame) -> DataFrame:
    """New weather rows: the first readable reading per date, ids continuing
    after the highest stored id in feed order."""
    typed = parse_weather_readings(feed)
    firsts = first_readings(typed).withColumnRenamed("src_order", "first_src_order")
    days = assign_weather_ids(firsts, max_weather_id(stored_weather))
    return conform(days, WEATHER_SCHEMA)


def weather_violations(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rule counts for a weather batch: dates already stored, repeated dates or
    ids in the batch, ids already stored."""
    stored_dates = stored.select("date").distinct()
    stored_ids = stored.select("weather_id").distinct()
    per_date = batch.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    per_id = batch.groupBy("weather_id").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        join_dimension(batch, stored_dates, "date", "left_semi").agg(
            F.count(F.lit(1)).alias("violations")
        ).select(F.lit("date_already_stored").alias("rule"), "violations"),
        per_date.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("date_repeated_in_batch").alias("rule"), "violations"),
        per_id.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("id_repeated_in_batch").alias("rule"), "violations"),
        join_dimension(batch, stored_ids, "weather_id", "left_semi").agg(
            F.count(F.lit(1)).alias("violations")
        ).select(F.lit("id_already_stored").alias("rule"), "violations"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _refuse_on(violations: DataFrame, what: str) -> None:
    found = {r["rule"]: r["violations"] for r in violations.collect()}
    bad = {k: v for k, v in found.items() if v}
    if bad:
        raise ConstraintViolation(f"{what} refused, nothing appended: {bad}")


def ingest_weather(store: TableStore, feed: DataFrame, batch_id: str) -> LoadResult:
    """Appends the feed's new days to the weather table; the whole batch is
    refused when any of its dates is already stored."""
    stored = store.read(WEATHER)
    batch = prepare_weather_batch(feed, stored)
    staged, rows = store.append(
        WEATHER, batch, batch_id, check=lambda s: _refuse_on(weather_violations(s, stored), "weather batch")
    )
    print(f"weather: {rows} new days stored")
    return LoadResult(rows, staged)


def ingest_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_over(spark, data_dir, "ingest-weather")
    feed = read_table(spark, data_dir, WEATHER_READINGS)
    return ingest_weather(store, feed, "weather_readings").batch


# --- crashes -------------------------------------------------------------------------------

def prepare_crash_batch(
    raw: DataFrame,
    weather: DataFrame,
    year_min: int | None = None,
    year_max: int | None = None,
) -> DataFrame:
    """The accidents rows a crash load appends: first valid line per id within
    the optional year bounds, then the weather link, which drops crashes on days
    without weather."""
    return accident_rows(link_weather(first_valid_crashes(raw, year_min, year_max), weather))


def accident_rows(linked: DataFrame, *more: str) -> DataFrame:
    """Typed crash lines with their weather ids as rows of the accidents table, followed by
    ``more`` of their columns."""
    shaped = linked.select(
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
        *more,
    )
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in ACCIDENTS_SCHEMA.fields]
    return shaped.select(*columns, *more)


RULES = (
    "id_null",
    "id_repeated_in_batch",
    "id_already_stored",
    "datetime_null",
    "date_null",
    "weather_link_missing",
)


def batch_violations(batch: DataFrame, stored: DataFrame, weather: DataFrame) -> DataFrame:
    """Per accidents rule, the batch rows that break it (0 included):
    null or repeated ids, ids already stored, null time or date, and weather
    links that match no weather row."""
    basics = batch.agg(
        F.count_if(F.col("accident_id").isNull()).alias("id_null"),
        F.count_if(F.col("crash_datetime").isNull()).alias("datetime_null"),
        F.count_if(F.col("crash_date").isNull()).alias("date_null"),
    )
    repeated = (
        batch.where(F.col("accident_id").isNotNull())
        .groupBy("accident_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("id_repeated_in_batch"))
    )
    # Only the id column of the stored table is scanned for the key check.
    already = (
        batch.select("accident_id")
        .join(stored.select("accident_id"), "accident_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("id_already_stored"))
    )
    ids = weather.select("weather_id").where(F.col("weather_id").isNotNull()).distinct()
    linked = join_dimension(
        batch.select("weather_id").where(F.col("weather_id").isNotNull()), ids, "weather_id", "left_anti"
    ).agg(F.count(F.lit(1)).alias("_orphans"))
    nulls = batch.agg(F.count_if(F.col("weather_id").isNull()).alias("_nulls"))
    one = F.lit(1)
    row = (
        basics.withColumn("_k", one)
        .join(repeated.withColumn("_k", one), "_k")
        .join(already.withColumn("_k", one), "_k")
        .join(linked.withColumn("_k", one), "_k")
        .join(nulls.withColumn("_k", one), "_k")
        .withColumn("weather_link_missing", F.col("_orphans") + F.col("_nulls"))
    )
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
                    for r in RULES
                ]
            )
        ).alias("v")
    ).select("v.*")


def ingest_crashes(
    store: TableStore,
    raw: DataFrame,
    batch_id: str,
    year_min: int | None = None,
    year_max: int | None = None,
) -> LoadResult:
    """Appends the crash export's kept crashes to the accidents table.

    The batch is written once, checked against the stored tables, and
    committed only without violations; the inserted row count is reported."""
    weather = store.read(WEATHER)
    batch = prepare_crash_batch(raw, weather, year_min, year_max)
    stored = store.read(ACCIDENTS)

    def check(staged: DataFrame) -> None:
        found = {r["rule"]: r["violations"] for r in batch_violations(staged, stored, weather).collect()}
        if found.get("weather_link_missing"):
            print(f"{found['weather_link_missing']} crashes link to no weather row")
        bad = {k: v for k, v in found.items() if v}
        if bad:
            raise ConstraintViolation(f"crash batch refused, nothing appended: {bad}")

    staged, rows = store.append(ACCIDENTS, batch, batch_id, check=check)
    print(f"accidents: {rows} crashes stored")
    return LoadResult(rows, staged)


def _load_weather_then(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    store = store_over(spark, data_dir, name)
    ingest_weather(store, read_table(spark, data_dir, WEATHER_READINGS), "weather_readings")
    return store


def ingest_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _load_weather_then(spark, data_dir, "ingest-crashes")
    raw = read_table(spark, data_dir, CRASH_REPORTS)
    return ingest_crashes(store, raw, "crash_reports").batch


def check_batch_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts for the crash batch of the export, before any append."""
    store = _load_weather_then(spark, data_dir, "check-batch")
    weather = store.read(WEATHER)
    raw = read_table(spark, data_dir, CRASH_REPORTS)
    batch = prepare_crash_batch(raw, weather).checkpoint(eager=True)
    return batch_violations(batch, store.read(ACCIDENTS), weather)


def load_everything(store: TableStore, feed: DataFrame, raw: DataFrame, batch_id: str) -> DataFrame:
    """Weather load, then the load of every valid crash with weather; returns the
    stored counts afterwards."""
    ingest_weather(store, feed, f"{batch_id}-weather")
    ingest_crashes(store, raw, f"{batch_id}-crashes")
    return load_audit(store.read(WEATHER), store.read(ACCIDENTS))


def load_everything_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = store_over(spark, data_dir, "load-everything")
    return load_everything(
        store,
        read_table(spark, data_dir, WEATHER_READINGS),
        read_table(spark, data_dir, CRASH_REPORTS),
        "initial",
    )


# --- SQL statements of the loads' results (used by the tests) -----------------------------

_NEW_DAYS = f"""r AS (
  SELECT src_order, {date_of('datetime')} AS date, {number_of('tmax')} AS temp_max,
         {number_of('min_temp')} AS temp_min, {number_of('precip')} AS precipitation,
         coalesce({tok('conditions')}, 'Unknown') AS weather_description,
         coalesce({tok('preciptype')}, 'Unknown') AS precipitation_type
  FROM weather_readings),
fr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY src_order) AS rn
                      FROM r WHERE date IS NOT NULL) WHERE rn = 1),
mx AS (SELECT coalesce(max(weather_id), 0) AS m FROM weather_days),
new_days AS (
  SELECT CAST(mx.m + row_number() OVER (ORDER BY src_order) AS INTEGER) AS weather_id, date,
         weather_description, precipitation, precipitation_type, temp_max, temp_min
  FROM fr, mx)"""

INGEST_WEATHER_SQL = f"WITH {_NEW_DAYS} SELECT * FROM new_days"

_STREET = (
    f"(CASE WHEN {tok('on_street_name')} IS NOT NULL "
    f"AND NOT regexp_full_match({tok('on_street_name')}, '\\s*') THEN {tok('on_street_name')} "
    f"WHEN {tok('off_street_name')} IS NOT NULL THEN {tok('off_street_name')} ELSE 'Unknown' END)"
)

CRASH_LINES_CTE = f"""ct AS (
  SELECT src_order, TRY_CAST(collision_id AS BIGINT) AS accident_id, {_D} AS crash_date,
         {_TS} AS crash_datetime, {tok('borough')} AS borough, {tok('zip_code')} AS zip_code,
         {_LAT} AS latitude, {_LON} AS longitude, {_STREET} AS street_name,
         CAST({_INJ} AS INTEGER) AS num_injuries, CAST({_DEAD} AS INTEGER) AS num_deaths,
         CAST({_SEV} AS INTEGER) AS severity, {_REASON} AS reason
  FROM crash_reports)"""

CRASH_FIRSTS_CTE = f"""{CRASH_LINES_CTE},
cf AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY accident_id ORDER BY src_order) AS rn
                      FROM ct WHERE reason IS NULL) WHERE rn = 1)"""

ALL_DAYS_CTE = f"""{_NEW_DAYS},
all_days AS (SELECT date, weather_id FROM weather_days UNION ALL SELECT date, weather_id FROM new_days)"""

INGEST_CRASHES_SQL = f"""
WITH {ALL_DAYS_CTE},
{CRASH_FIRSTS_CTE}
SELECT cf.accident_id, cf.crash_datetime, cf.crash_date, cf.borough, cf.zip_code, cf.latitude,
       cf.longitude, cf.street_name, 'ON_STREET' AS street_type, cf.num_injuries, cf.num_deaths,
       cf.severity, d.weather_id
FROM cf JOIN all_days d ON d.date = cf.crash_date
"""

CHECK_BATCH_CONSTRAINTS_SQL = f"""
WITH b AS ({INGEST_CRASHES_SQL}),
rules AS (
  SELECT 'id_null' AS rule, count(*) FILTER (WHERE accident_id IS NULL) AS violations FROM b
  UNION ALL SELECT 'id_repeated_in_batch', count(accident_id) - count(DISTINCT accident_id) FROM b
  UNION ALL SELECT 'id_already_stored',
    (SELECT count(*) FROM b WHERE accident_id IN (SELECT accident_id FROM crash_records))
  UNION ALL SELECT 'datetime_null', count(*) FILTER (WHERE crash_datetime IS NULL) FROM b
  UNION ALL SELECT 'date_null', count(*) FILTER (WHERE crash_date IS NULL) FROM b
  UNION ALL SELECT 'weather_link_missing', count(*) FILTER (WHERE weather_id IS NULL) FROM b)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM rules
"""
