"""Jobs over the raw crash export: typing, validity, deduplication, sampling,
the weather link, and the data-quality views of the export.

All of them start from the export as received (text columns plus the line
position ``src_order``) and share the rules of ``operators.validate``.  The
``*_SQL`` constants restate results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.dates import with_date_and_datetime
from incident_analytics.functions.numbers import finite_number, whole_count
from incident_analytics.functions.measures import severity_label
from incident_analytics.functions.sql_fragments import (
    count_of,
    date_of,
    datetime_of,
    number_of,
    tok,
)
from incident_analytics.functions.text import null_if_token
from incident_analytics.operators.dedup import first_per_key
from incident_analytics.operators.joins import join_dimension
from incident_analytics.operators.ordering import with_running_max_before
from incident_analytics.operators.sampling import exact_sample
from incident_analytics.operators.validate import (
    failure_reason,
    street_name,
    typed_reports,
    valid_lines,
    where_typed,
    with_casualties,
)
from incident_analytics.plans.weather import first_readings, readings
from incident_analytics.session import fresh_folder
from incident_analytics.sources.raw_reports import (
    REQUIRED_COLUMNS,
    normalize_headers,
    read_crash_reports,
    require_columns,
)
from incident_analytics.sources.tables import CRASH_REPORTS, WEATHER_DAYS, read_table

# DuckDB forms of the typed columns of a raw line.
_D = date_of("crash_date")
_TS = datetime_of(_D, "crash_time")
_LAT = number_of("latitude")
_LON = number_of("longitude")
_REASON = (
    f"(CASE WHEN {_D} IS NULL THEN 'bad_date' WHEN {_TS} IS NULL THEN 'bad_time' "
    f"WHEN {_LAT} IS NULL OR {_LON} IS NULL THEN 'bad_coordinates' END)"
)
_INJ = count_of("number_of_persons_injured")
_DEAD = count_of("number_of_persons_killed")
_SEV = f"(CASE WHEN {_DEAD} > 0 OR {_INJ} >= 3 THEN 1 ELSE 0 END)"
# Validity and the first valid line per id, as SQL views.
_TYPED = f"""typed AS (
  SELECT src_order, TRY_CAST(collision_id AS BIGINT) AS id, {_D} AS crash_date,
         {_TS} AS crash_datetime, {_LAT} AS latitude, {_LON} AS longitude,
         {_REASON} AS reason, {_SEV} AS severity
  FROM crash_reports)"""
_FIRSTS = """firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_order) AS rn,
                        count(*) OVER (PARTITION BY id) AS lines
                 FROM typed WHERE reason IS NULL) WHERE rn = 1)"""
_FEED_DAYS = f"""feed_days AS (
  SELECT DISTINCT {date_of('datetime')} AS date FROM weather_readings
  WHERE {date_of('datetime')} IS NOT NULL)"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRASH_REPORTS)


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_reports(_raw(spark, data_dir))


# --- reading and typing --------------------------------------------------------------

READ_CRASH_REPORTS_SQL = "SELECT src_order AS SRC_ORDER, " + ", ".join(
    f"{tok(c.lower())} AS {c}" for c in REQUIRED_COLUMNS
) + " FROM crash_reports"


def read_crash_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_crash_reports(_raw(spark, data_dir))


VALIDATE_CRASH_REPORTS_SQL = f"""
SELECT src_order, {tok('collision_id')} AS collision_id, {_D} AS crash_date,
       {_TS} AS crash_datetime, {_LAT} AS latitude, {_LON} AS longitude, {_REASON} AS reason
FROM crash_reports
"""


def validate_crash_reports(raw: DataFrame) -> DataFrame:
    """Every raw line typed, with the first validity rule it fails (or null)."""
    return typed_reports(raw).select(
        "src_order", "collision_id", "crash_date", "crash_datetime", "latitude", "longitude", "reason"
    )


def validate_crash_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_crash_reports(_raw(spark, data_dir))


QUARANTINE_BAD_REPORTS_SQL = f"""
SELECT src_order, collision_id, crash_date, crash_time, latitude, longitude, {_REASON} AS reason
FROM crash_reports WHERE {_REASON} IS NOT NULL
"""


def quarantine_bad_reports(raw: DataFrame) -> DataFrame:
    """The invalid lines, their text unchanged, with the first rule each fails.

    Computed in one pass over the export: the rules read null-token-cleaned
    values while the output keeps the text as received."""
    norm = require_columns(normalize_headers(raw), REQUIRED_COLUMNS + ("SRC_ORDER",))
    cleaned = norm.withColumns(
        {
            "_date_text": null_if_token(F.col("CRASH_DATE")),
            "_time_text": null_if_token(F.col("CRASH_TIME")),
        }
    )
    parsed = with_date_and_datetime(
        cleaned, "_date_text", "_time_text", "_date", "_datetime", "_time_ok"
    )
    reason = failure_reason(
        F.col("_date"),
        F.col("_time_ok"),
        finite_number(null_if_token(F.col("LATITUDE"))),
        finite_number(null_if_token(F.col("LONGITUDE"))),
    )
    return parsed.select(
        F.col("SRC_ORDER").alias("src_order"),
        F.col("COLLISION_ID").alias("collision_id"),
        F.col("CRASH_DATE").alias("crash_date"),
        F.col("CRASH_TIME").alias("crash_time"),
        F.col("LATITUDE").alias("latitude"),
        F.col("LONGITUDE").alias("longitude"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def write_quarantine(rejected: DataFrame, path: str) -> DataFrame:
    """Writes the rejected lines as a Parquet table at ``path`` and reads it back."""
    rejected.write.mode("errorifexists").parquet(path)
    return rejected.sparkSession.read.parquet(path)


def quarantine_bad_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_quarantine(
        quarantine_bad_reports(_raw(spark, data_dir)), fresh_folder(spark, "quarantine")
    )


PARSE_CRASH_DATES_SQL = f"SELECT src_order, {_D} AS crash_date FROM crash_reports WHERE {_D} IS NOT NULL"


def parse_crash_dates(raw: DataFrame) -> DataFrame:
    """Lines whose date reads, with that date."""
    return typed_reports(raw).where(F.col("crash_date").isNotNull()).select("src_order", "crash_date")


def parse_crash_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_crash_dates(_raw(spark, data_dir))


COMBINE_DATE_TIME_SQL = (
    f"SELECT src_order, {_TS} AS crash_datetime FROM crash_reports WHERE {_TS} IS NOT NULL"
)


def combine_date_time(raw: DataFrame) -> DataFrame:
    """Lines whose date and time both read, with the wall-clock timestamp."""
    return (
        typed_reports(raw)
        .where(F.col("crash_datetime").isNotNull())
        .select("src_order", "crash_datetime")
    )


def combine_date_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_date_time(_raw(spark, data_dir))


COERCE_COORDINATES_SQL = f"SELECT src_order, {_LAT} AS latitude, {_LON} AS longitude FROM crash_reports"


def coerce_coordinates(raw: DataFrame) -> DataFrame:
    """Every line with its coordinates as numbers (null when unreadable)."""
    return typed_reports(raw).select("src_order", "latitude", "longitude")


def coerce_coordinates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_coordinates(_raw(spark, data_dir))


CASUALTY_COUNTS_SQL = f"SELECT src_order, {_INJ} AS num_injuries, {_DEAD} AS num_deaths FROM crash_reports"


def casualty_counts(raw: DataFrame) -> DataFrame:
    """Every line with whole-number casualty counts; a count that is not a
    number stops the job."""
    return with_casualties(typed_reports(raw)).select("src_order", "num_injuries", "num_deaths")


def casualty_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return casualty_counts(_raw(spark, data_dir))


LABEL_SEVERITY_SQL = f"SELECT src_order, {_SEV} AS severity FROM crash_reports"


def label_severity(raw: DataFrame) -> DataFrame:
    """Every line labelled 1 (killed > 0 or injured >= 3) or 0."""
    return with_casualties(typed_reports(raw)).select("src_order", "severity")


def label_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_severity(_raw(spark, data_dir))


RESOLVE_STREET_SQL = f"""
SELECT src_order,
       CASE WHEN {tok('on_street_name')} IS NOT NULL
                 AND NOT regexp_full_match({tok('on_street_name')}, '\\s*')
              THEN {tok('on_street_name')}
            WHEN {tok('off_street_name')} IS NOT NULL THEN {tok('off_street_name')}
            ELSE 'Unknown' END AS street_name,
       'ON_STREET' AS street_type
FROM crash_reports
"""


def resolve_street(raw: DataFrame) -> DataFrame:
    """Every line's stored street name and the constant street type."""
    t = typed_reports(raw)
    return t.select(
        "src_order",
        street_name(F.col("on_street_name"), F.col("off_street_name")).alias("street_name"),
        F.lit("ON_STREET").alias("street_type"),
    )


def resolve_street_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_street(_raw(spark, data_dir))


FILTER_CRASH_YEARS_SQL = f"""
SELECT src_order, {_D} AS crash_date FROM crash_reports
WHERE {_D} IS NOT NULL AND year({_D}) BETWEEN 2019 AND 2020
"""


def year_bounds(date_col: str, year_min: int | None, year_max: int | None):
    """Inclusive year bounds on a date column, written as a date range."""
    cond = F.col(date_col).isNotNull()
    if year_min is not None:
        cond = cond & (F.col(date_col) >= F.lit(dt.date(year_min, 1, 1)))
    if year_max is not None:
        cond = cond & (F.col(date_col) <= F.lit(dt.date(year_max, 12, 31)))
    return cond


def filter_crash_years(
    raw: DataFrame, year_min: int | None = None, year_max: int | None = None
) -> DataFrame:
    """Lines whose date reads and whose year lies within the optional bounds."""
    return (
        typed_reports(raw)
        .where(year_bounds("crash_date", year_min, year_max))
        .select("src_order", "crash_date")
    )


def filter_crash_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_crash_years(_raw(spark, data_dir), year_min=2019, year_max=2020)


# --- first valid line per id, sample, weather link --------------------------------------

KEEP_FIRST_REPORT_SQL = f"""
WITH {_TYPED}
SELECT id AS collision_id, min(src_order) AS src_order, count(*) AS lines
FROM typed WHERE reason IS NULL GROUP BY id
"""


def keep_first_report(raw: DataFrame) -> DataFrame:
    """Per collision id (as an integer): the first valid line and the number of
    valid lines carrying the id."""
    return valid_lines(raw).groupBy(F.col("collision_id").try_cast("bigint").alias("collision_id")).agg(
        F.min("src_order").alias("src_order"), F.count(F.lit(1)).alias("lines")
    )


def keep_first_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_first_report(_raw(spark, data_dir))


def sample_crashes(raw: DataFrame, max_rows: int = 500_000, seed: int = 0) -> DataFrame:
    """The first valid line of each crash, or a repeatable sample of exactly ``max_rows`` of
    them when there are more, for trial loads and quick looks at a large export."""
    firsts = keep_first_report(raw).select("collision_id", "src_order")
    return exact_sample(firsts, max_rows, "collision_id", seed)


def sample_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_crashes(_raw(spark, data_dir))


def first_valid_crashes(
    raw: DataFrame, year_min: int | None = None, year_max: int | None = None, more: tuple = ()
) -> DataFrame:
    """The full first valid line per id (``accident_id``), typed and labelled, with ``more``
    text columns of the export.

    Counts are typed on every valid line before deduplication, so a bad count
    anywhere among valid lines stops the load."""
    valid = valid_lines(raw, *more).where(year_bounds("crash_date", year_min, year_max))
    valid = with_casualties(valid).withColumn(
        "accident_id", F.col("collision_id").try_cast("bigint")
    )
    return first_per_key(valid.drop("collision_id", "reason"), "accident_id")


LINK_WEATHER_SQL = f"""
WITH {_TYPED}, {_FIRSTS}
SELECT f.id AS collision_id, f.crash_date, w.weather_id
FROM firsts f JOIN weather_days w ON w.date = f.crash_date
"""


def link_weather(crashes: DataFrame, weather: DataFrame, date_col: str = "crash_date") -> DataFrame:
    """Crashes with the weather id of their date; crashes whose date has no
    weather row are dropped.  Weather has one row per day, so it is broadcast
    when its size allows."""
    w = weather.select(F.col("date").alias(date_col), "weather_id")
    return join_dimension(crashes, w, date_col, "inner")


def link_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = first_valid_crashes(_raw(spark, data_dir))
    linked = link_weather(firsts, read_table(spark, data_dir, WEATHER_DAYS))
    return linked.select(F.col("accident_id").alias("collision_id"), "crash_date", "weather_id")


def known_weather_days(weather: DataFrame, feed_typed: DataFrame) -> DataFrame:
    """Dates that have weather once the feed is loaded: stored days plus days
    with a readable reading in the feed."""
    return (
        weather.select("date")
        .unionByName(first_readings(feed_typed).select("date"))
        .distinct()
    )


CRASHES_WITHOUT_WEATHER_SQL = f"""
WITH {_TYPED}, {_FIRSTS}, {_FEED_DAYS}
SELECT crash_date, count(*) AS crashes, count(*) FILTER (WHERE severity = 1) AS serious
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM weather_days w WHERE w.date = f.crash_date)
  AND NOT EXISTS (SELECT 1 FROM feed_days d WHERE d.date = f.crash_date)
GROUP BY crash_date
"""


def crashes_without_weather(raw: DataFrame, weather: DataFrame, feed_typed: DataFrame) -> DataFrame:
    """Per crash date with no stored or incoming weather: the crashes the load drops."""
    firsts = first_valid_crashes(raw)
    days = known_weather_days(weather, feed_typed).withColumnRenamed("date", "crash_date")
    missing = join_dimension(firsts, days, "crash_date", "left_anti")
    return (
        missing.groupBy("crash_date")
        .agg(F.count(F.lit(1)).alias("crashes"), F.count_if(F.col("severity") == 1).alias("serious"))
        .orderBy("crash_date")
    )


def crashes_without_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crashes_without_weather(
        _raw(spark, data_dir), read_table(spark, data_dir, WEATHER_DAYS), readings(spark, data_dir)
    )


# --- export quality ---------------------------------------------------------------------

DUPLICATE_COLLISION_REPORT_SQL = """
WITH v AS (
  SELECT collision_id, count(*) AS n, min(src_order) AS lo, max(src_order) AS hi
  FROM crash_reports
  GROUP BY collision_id, crash_date, crash_time, borough, zip_code, latitude, longitude,
           on_street_name, cross_street_name, off_street_name, number_of_persons_injured,
           number_of_persons_killed, contributing_factor_vehicle_1, vehicle_type_code_1)
SELECT collision_id, sum(n)::BIGINT AS lines, count(*) AS versions,
       min(lo) AS first_src_order, max(hi) AS last_src_order
FROM v GROUP BY collision_id HAVING sum(n) >= 2
"""


def duplicate_collision_report(raw: DataFrame, order: str = "src_order") -> DataFrame:
    """Ids on two or more lines: line count, distinct line contents (ignoring
    the line position; nulls equal) and the first and last line position.

    Two grouped aggregates: identical re-sends collapse in the first, before
    the per-id shuffle."""
    id_col = next(c for c in raw.columns if c.lower() == "collision_id")
    content = [c for c in raw.columns if c != order]
    versions = raw.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi")
    )
    return (
        versions.groupBy(F.col(id_col).alias("collision_id"))
        .agg(
            F.sum("_n").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("versions"),
            F.min("_lo").alias("first_src_order"),
            F.max("_hi").alias("last_src_order"),
        )
        .where(F.col("lines") >= 2)
    )


def duplicate_collision_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_collision_report(_raw(spark, data_dir))


LATE_REPORTS_SQL = f"""
WITH d AS (SELECT src_order, {_D} AS crash_date FROM crash_reports WHERE {_D} IS NOT NULL),
s AS (SELECT *, max(crash_date) OVER (ORDER BY src_order
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen FROM d)
SELECT src_order, crash_date, newest_seen, CAST(newest_seen - crash_date AS INTEGER) AS lag_days
FROM s WHERE newest_seen - crash_date > 30
"""


def late_reports(raw: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Lines dated more than ``max_lag_days`` before the newest date seen on
    earlier lines (lines without a readable date are ignored throughout)."""
    dated = parse_crash_dates(raw)
    seen = with_running_max_before(dated, [F.col("src_order")], "crash_date", "newest_seen")
    lag = F.datediff("newest_seen", "crash_date")
    return seen.where(lag > max_lag_days).select(
        "src_order", "crash_date", "newest_seen", lag.cast("int").alias("lag_days")
    )


def late_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_reports(_raw(spark, data_dir))


REPORT_QUALITY_SUMMARY_SQL = f"""
WITH {_TYPED}, {_FEED_DAYS},
o AS (
  SELECT CASE WHEN reason IS NOT NULL THEN reason
              WHEN row_number() OVER (PARTITION BY id, reason IS NULL ORDER BY src_order) > 1
                THEN 'repeated_id'
              WHEN crash_date IN (SELECT date FROM weather_days)
                OR crash_date IN (SELECT date FROM feed_days) THEN 'loaded'
              ELSE 'no_weather' END AS outcome
  FROM typed)
SELECT outcome, count(*) AS lines FROM o GROUP BY outcome
"""


def report_quality_summary(raw: DataFrame, weather: DataFrame, feed_typed: DataFrame) -> DataFrame:
    """Lines per fate in a load: each invalid reason, repeated_id (an earlier
    valid line has the id), no_weather, or loaded.  Built from aggregates only:
    invalid lines by reason, then one row per id for the valid ones."""
    typed = typed_reports(raw)
    bad = (
        where_typed(typed, F.col("reason").isNotNull())
        .groupBy(F.col("reason").alias("outcome"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    valid = valid_lines(raw).select(
        F.col("collision_id").try_cast("bigint").alias("accident_id"), "src_order", "crash_date"
    )
    firsts = first_per_key(valid, "accident_id", count_as="_lines")
    days = known_weather_days(weather, feed_typed).select(
        F.col("date").alias("crash_date"), F.lit(True).alias("_has")
    )
    flagged = join_dimension(firsts, days, "crash_date", "left")
    per_id = flagged.select(
        F.when(F.col("_has"), "loaded").otherwise("no_weather").alias("outcome"),
        (F.col("_lines") - 1).alias("_repeats"),
    )
    kept = per_id.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))
    repeats = per_id.agg(F.sum("_repeats").cast("bigint").alias("lines")).select(
        F.lit("repeated_id").alias("outcome"), "lines"
    )
    return (
        bad.unionByName(kept)
        .unionByName(repeats)
        .where(F.col("lines") > 0)
        .orderBy("outcome")
    )


def report_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_quality_summary(
        _raw(spark, data_dir), read_table(spark, data_dir, WEATHER_DAYS), readings(spark, data_dir)
    )
