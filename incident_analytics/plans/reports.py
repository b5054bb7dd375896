"""Hotspot, trend and chart reports over the stored accidents table.

Every report is one grouped aggregation (partial aggregation before the
shuffle, so a borough or ZIP holding a third of all rows costs one partial row
per task), optionally joined with the small daily-weather table after the
crashes have been reduced to one row per day.  Each function takes the
accidents DataFrame (and weather where needed); the ``*_job`` wrappers read
them from a data folder.  The ``*_SQL`` constants state each result in DuckDB
SQL over views named ``crash_records`` and ``weather_days`` and are used by the
tests as independent oracles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_analytics.functions.measures import (
    fraction_half_up,
    pct_half_up,
    serious_count,
)
from incident_analytics.functions.text import strip
from incident_analytics.operators.grid import cell_index, is_located
from incident_analytics.operators.joins import join_dimension
from incident_analytics.sources.tables import CRASH_RECORDS, WEATHER_DAYS, read_table

# Shared DuckDB fragments: serious count and the exact half-up percentage.
_S = "count(*) FILTER (WHERE severity = 1)"


def _pct(s: str, n: str) -> str:
    return f"CAST(((20000 * ({s}) + ({n})) // (2 * ({n}))) AS DOUBLE) / 100.0"


def _accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRASH_RECORDS)


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_DAYS)


def _counts(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_accidents"),
        serious_count().alias("serious_accidents"),
    )


# --- borough by hour, one year -------------------------------------------------

BOROUGH_HOUR_HOTSPOTS_SQL = """
SELECT borough, CAST(hour(crash_datetime) AS INTEGER) AS hour_of_day,
       count(*) AS total_accidents, count(*) FILTER (WHERE severity = 1) AS serious_accidents
FROM crash_records
WHERE crash_date BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
GROUP BY 1, 2
ORDER BY serious_accidents DESC, total_accidents DESC, borough ASC NULLS LAST, hour_of_day
"""


def borough_hour_hotspots(
    accidents: DataFrame, start: str = "2019-01-01", end: str = "2019-12-31"
) -> DataFrame:
    """All and serious crashes by borough (null is a group) and hour, for dates in
    [start, end]; busiest serious groups first.  The date range is written as a
    range so it reaches the Parquet scan as a pushed filter."""
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return (
        _counts(
            accidents.where(F.col("crash_date").between(F.lit(lo), F.lit(hi))),
            "borough",
            F.hour("crash_datetime").alias("hour_of_day"),
        )
        .orderBy(
            F.desc("serious_accidents"),
            F.desc("total_accidents"),
            F.asc_nulls_last("borough"),
            F.asc("hour_of_day"),
        )
    )


def borough_hour_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_hour_hotspots(_accidents(spark, data_dir))


# --- borough severity -----------------------------------------------------------

BOROUGH_SEVERITY_SQL = f"""
WITH g AS (
  SELECT borough, count(*) AS n, {_S} AS s, sum(severity) AS sev, count(severity) AS lab
  FROM crash_records WHERE borough IS NOT NULL GROUP BY borough HAVING count(*) >= 100)
SELECT borough, n AS total_accidents, s AS serious_accidents,
       CASE WHEN lab > 0 THEN CAST(((2000 * sev + lab) // (2 * lab)) AS DOUBLE) / 1000.0 END
         AS serious_fraction,
       {_pct('s', 'n')} AS serious_pct
FROM g ORDER BY serious_fraction DESC NULLS LAST, total_accidents DESC, borough
"""


def borough_severity(accidents: DataFrame, min_crashes: int = 100) -> DataFrame:
    """Per borough with at least ``min_crashes`` crashes: counts, the mean label
    rounded to 3 places (null labels left out) and the serious percentage
    (null labels counted in the denominator)."""
    g = (
        accidents.where(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("total_accidents"),
            serious_count().alias("serious_accidents"),
            F.sum("severity").alias("_sev"),
            F.count("severity").alias("_lab"),
        )
        .where(F.col("total_accidents") >= min_crashes)
    )
    return g.select(
        "borough",
        "total_accidents",
        "serious_accidents",
        fraction_half_up("_sev", "_lab", 3).alias("serious_fraction"),
        pct_half_up("serious_accidents", "total_accidents").alias("serious_pct"),
    ).orderBy(F.desc_nulls_last("serious_fraction"), F.desc("total_accidents"), "borough")


def borough_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_severity(_accidents(spark, data_dir))


# --- weekday severity -------------------------------------------------------------

WEEKDAY_SEVERITY_SQL = f"""
SELECT CAST(dayofweek(crash_datetime) AS INTEGER) AS day_of_week,
       dayname(crash_datetime) AS day_name,
       count(*) AS total_accidents, {_S} AS serious_accidents,
       {_pct(_S, 'count(*)')} AS serious_pct
FROM crash_records WHERE crash_datetime IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


def weekday_severity(accidents: DataFrame) -> DataFrame:
    """Per weekday (0 = Sunday) with its English name: counts and serious %."""
    g = _counts(
        accidents.where(F.col("crash_datetime").isNotNull()),
        (F.dayofweek("crash_datetime") - 1).alias("day_of_week"),
        F.date_format("crash_datetime", "EEEE").alias("day_name"),
    )
    return g.withColumn(
        "serious_pct", pct_half_up("serious_accidents", "total_accidents")
    ).orderBy("day_of_week")


def weekday_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_severity(_accidents(spark, data_dir))


# --- ZIP hotspots -----------------------------------------------------------------

ZIP_HOTSPOTS_SQL = f"""
SELECT zip_code, count(*) AS total_accidents, {_S} AS serious_accidents,
       {_pct(_S, 'count(*)')} AS serious_pct
FROM crash_records WHERE zip_code IS NOT NULL GROUP BY zip_code HAVING count(*) >= 50
ORDER BY serious_accidents DESC, zip_code LIMIT 20
"""


def zip_hotspots(accidents: DataFrame, min_crashes: int = 50, top: int = 20) -> DataFrame:
    """The ``top`` ZIP codes by serious crashes among those with at least
    ``min_crashes`` crashes (ties by ZIP text)."""
    g = _counts(accidents.where(F.col("zip_code").isNotNull()), "zip_code").where(
        F.col("total_accidents") >= min_crashes
    )
    return (
        g.withColumn("serious_pct", pct_half_up("serious_accidents", "total_accidents"))
        .orderBy(F.desc("serious_accidents"), "zip_code")
        .limit(top)
    )


def zip_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_hotspots(_accidents(spark, data_dir))


# --- monthly trend ----------------------------------------------------------------

MONTHLY_TREND_SQL = f"""
SELECT CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month,
       count(*) AS total_accidents, {_S} AS serious_accidents,
       {_pct(_S, 'count(*)')} AS serious_pct
FROM crash_records WHERE crash_date IS NOT NULL GROUP BY 1, 2 ORDER BY year DESC, month
"""


def monthly_trend(accidents: DataFrame) -> DataFrame:
    """Per calendar month of the crash date: counts and serious %; newest year first."""
    g = _counts(
        accidents.where(F.col("crash_date").isNotNull()),
        F.year("crash_date").alias("year"),
        F.month("crash_date").alias("month"),
    )
    return g.withColumn(
        "serious_pct", pct_half_up("serious_accidents", "total_accidents")
    ).orderBy(F.desc("year"), "month")


def monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_trend(_accidents(spark, data_dir))


# --- chart data -------------------------------------------------------------------

CHART_INPUT_SQL = """
SELECT accident_id, crash_datetime, borough, severity FROM crash_records
WHERE crash_datetime IS NOT NULL AND borough IS NOT NULL
"""


def chart_input(accidents: DataFrame) -> DataFrame:
    """The crashes the charts read: those with a time and a borough."""
    return accidents.where(
        F.col("crash_datetime").isNotNull() & F.col("borough").isNotNull()
    ).select("accident_id", "crash_datetime", "borough", "severity")


def chart_input_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_input(_accidents(spark, data_dir))


HOURLY_COUNTS_SQL = """
SELECT CAST(hour(crash_datetime) AS INTEGER) AS hour, count(*) AS count FROM crash_records
WHERE crash_datetime IS NOT NULL AND borough IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def hourly_counts(chart_rows: DataFrame) -> DataFrame:
    """Crashes per hour of day over the chart input (crashes with a borough)."""
    return (
        chart_rows.groupBy(F.hour("crash_datetime").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("hour")
    )


def hourly_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_counts(chart_input(_accidents(spark, data_dir)))


BOROUGH_SERIOUS_RATE_SQL = """
SELECT borough, count(severity) AS total, CAST(coalesce(sum(severity), 0) AS BIGINT) AS serious,
       CASE WHEN count(severity) > 0 THEN coalesce(sum(severity), 0) / count(severity) END
         AS serious_rate
FROM crash_records WHERE crash_datetime IS NOT NULL AND borough IS NOT NULL
GROUP BY borough ORDER BY borough
"""


def borough_serious_rate(chart_rows: DataFrame) -> DataFrame:
    """Per borough of the chart input: labelled crashes, their label sum and the
    unrounded serious rate (null without labels).  No minimum size."""
    g = chart_rows.groupBy("borough").agg(
        F.count("severity").alias("total"),
        F.coalesce(F.sum("severity"), F.lit(0)).cast("bigint").alias("serious"),
    )
    return g.withColumn(
        "serious_rate",
        F.when(F.col("total") > 0, F.col("serious").cast("double") / F.col("total")),
    ).orderBy("borough")


def borough_serious_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_serious_rate(chart_input(_accidents(spark, data_dir)))


# --- load audit, orphans, constraint audit ------------------------------------------

LOAD_AUDIT_SQL = """
SELECT (SELECT count(*) FROM weather_days) AS weather_rows,
       (SELECT count(*) FROM crash_records) AS accident_rows,
       (SELECT count(weather_id) FROM crash_records) AS linked_rows
"""


def load_audit(weather: DataFrame, accidents: DataFrame) -> DataFrame:
    """One row: weather days, crashes, and crashes carrying a weather link."""
    w = weather.agg(F.count(F.lit(1)).alias("weather_rows"))
    a = accidents.agg(
        F.count(F.lit(1)).alias("accident_rows"), F.count("weather_id").alias("linked_rows")
    )
    # Two one-row aggregates side by side.
    return w.withColumn("_k", F.lit(1)).join(a.withColumn("_k", F.lit(1)), "_k").drop("_k")


def load_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_audit(_weather(spark, data_dir), _accidents(spark, data_dir))


FIND_ORPHANS_SQL = """
SELECT accident_id, crash_date, weather_id FROM crash_records a
WHERE weather_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_days w WHERE w.weather_id = a.weather_id)
"""


def find_orphans(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Crashes whose non-null weather link matches no weather day."""
    ids = weather.where(F.col("weather_id").isNotNull()).select("weather_id").distinct()
    return join_dimension(
        accidents.where(F.col("weather_id").isNotNull()).select(
            "accident_id", "crash_date", "weather_id"
        ),
        ids,
        "weather_id",
        "left_anti",
    ).select("accident_id", "crash_date", "weather_id")


def find_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_orphans(_accidents(spark, data_dir), _weather(spark, data_dir))


# --- grid cells, streets, ZIPs per borough -------------------------------------------

GRID_CELL_HOTSPOTS_SQL = f"""
WITH c AS (
  SELECT CAST(floor(CAST(latitude AS DECIMAL(24,12)) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(longitude AS DECIMAL(24,12)) * 100) AS INTEGER) AS cell_lon, severity
  FROM crash_records
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0))
SELECT cell_lat, cell_lon, count(*) AS total_accidents, {_S} AS serious_accidents,
       {_pct(_S, 'count(*)')} AS serious_pct
FROM c GROUP BY 1, 2 HAVING count(*) >= 50
ORDER BY serious_accidents DESC, cell_lat, cell_lon LIMIT 20
"""


def grid_cell_hotspots(accidents: DataFrame, min_crashes: int = 50, top: int = 20) -> DataFrame:
    """The ``top`` cells of 0.01 degree by serious crashes among cells with at
    least ``min_crashes`` crashes; (0, 0) placements are left out."""
    located = accidents.where(is_located())
    g = _counts(located, cell_index("latitude").alias("cell_lat"), cell_index("longitude").alias("cell_lon"))
    return (
        g.where(F.col("total_accidents") >= min_crashes)
        .withColumn("serious_pct", pct_half_up("serious_accidents", "total_accidents"))
        .orderBy(F.desc("serious_accidents"), "cell_lat", "cell_lon")
        .limit(top)
    )


def grid_cell_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_cell_hotspots(_accidents(spark, data_dir))


STREET_HOTSPOTS_SQL = f"""
WITH s AS (
  SELECT regexp_replace(street_name, '^\\s+|\\s+$', '', 'g') AS street, severity FROM crash_records)
SELECT street, count(*) AS total_accidents, {_S} AS serious_accidents,
       {_pct(_S, 'count(*)')} AS serious_pct
FROM s WHERE street IS NOT NULL AND street <> '' AND street <> 'Unknown'
GROUP BY street HAVING count(*) >= 50 ORDER BY serious_accidents DESC, street LIMIT 20
"""


def street_hotspots(accidents: DataFrame, min_crashes: int = 50, top: int = 20) -> DataFrame:
    """The ``top`` streets (name without surrounding white space, case kept) by
    serious crashes among streets with at least ``min_crashes`` crashes;
    empty and ``Unknown`` names are left out."""
    s = accidents.select(strip(F.col("street_name")).alias("street"), "severity").where(
        F.col("street").isNotNull() & (F.col("street") != "") & (F.col("street") != "Unknown")
    )
    return (
        _counts(s, "street")
        .where(F.col("total_accidents") >= min_crashes)
        .withColumn("serious_pct", pct_half_up("serious_accidents", "total_accidents"))
        .orderBy(F.desc("serious_accidents"), "street")
        .limit(top)
    )


def street_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_hotspots(_accidents(spark, data_dir))


ZIP_TOP_PER_BOROUGH_SQL = f"""
WITH g AS (
  SELECT borough, zip_code, count(*) AS total_accidents, {_S} AS serious_accidents
  FROM crash_records WHERE borough IS NOT NULL AND zip_code IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY borough
            ORDER BY serious_accidents DESC, total_accidents DESC, zip_code) AS rank FROM g)
SELECT borough, CAST(rank AS INTEGER) AS rank, zip_code, total_accidents, serious_accidents
FROM r WHERE rank <= 3 ORDER BY borough, rank
"""


def zip_top_per_borough(accidents: DataFrame, top: int = 3) -> DataFrame:
    """Per borough, its ``top`` ZIP codes by serious then all crashes (ties by ZIP).

    The window runs over the per-(borough, ZIP) aggregate, one row per pair."""
    g = _counts(
        accidents.where(F.col("borough").isNotNull() & F.col("zip_code").isNotNull()),
        "borough",
        "zip_code",
    )
    w = Window.partitionBy("borough").orderBy(
        F.desc("serious_accidents"), F.desc("total_accidents"), "zip_code"
    )
    return (
        g.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(
            "borough",
            F.col("rank").cast("int").alias("rank"),
            "zip_code",
            "total_accidents",
            "serious_accidents",
        )
        .orderBy("borough", "rank")
    )


def zip_top_per_borough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_top_per_borough(_accidents(spark, data_dir))


ZIP_MONTH_HOTSPOTS_SQL = f"""
WITH g AS (
  SELECT borough, CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month,
         zip_code, count(*) AS total_accidents, {_S} AS serious_accidents
  FROM crash_records WHERE borough IS NOT NULL AND zip_code IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT *, CAST(row_number() OVER (PARTITION BY borough, year, month
         ORDER BY serious_accidents DESC, total_accidents DESC, zip_code) AS INTEGER) AS rank FROM g
"""


def zip_month_hotspots(accidents: DataFrame) -> DataFrame:
    """The ZIP codes of each borough, ranked month by month by serious, then all crashes
    (ties by ZIP), to follow how hotspots move.  ZIPs without crashes in a month have no row."""
    g = _counts(
        accidents.where(F.col("borough").isNotNull() & F.col("zip_code").isNotNull()),
        "borough",
        F.year("crash_date").alias("year"),
        F.month("crash_date").alias("month"),
        "zip_code",
    )
    w = Window.partitionBy("borough", "year", "month").orderBy(
        F.desc("serious_accidents"), F.desc("total_accidents"), "zip_code"
    )
    return g.withColumn("rank", F.row_number().over(w))


def zip_month_hotspots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_month_hotspots(_accidents(spark, data_dir))


# --- time patterns ---------------------------------------------------------------------

ROLLING_SERIOUS_7D_SQL = """
WITH d AS (
  SELECT borough, crash_date, count(*) AS n, count(*) FILTER (WHERE severity = 1) AS s
  FROM crash_records WHERE borough IS NOT NULL AND crash_date IS NOT NULL GROUP BY 1, 2)
SELECT borough, crash_date,
       CAST(sum(n) OVER w AS BIGINT) AS total_7d, CAST(sum(s) OVER w AS BIGINT) AS serious_7d
FROM d WINDOW w AS (PARTITION BY borough ORDER BY crash_date
                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def rolling_serious_7d(accidents: DataFrame, days: int = 7) -> DataFrame:
    """Per borough and crash day: crashes and serious crashes over the trailing
    ``days`` calendar days.  Crashes are first reduced to one row per borough and
    day, so each borough's window runs over at most one row per calendar day."""
    d = _counts(
        accidents.where(F.col("borough").isNotNull() & F.col("crash_date").isNotNull()),
        "borough",
        "crash_date",
    ).withColumn("_day", F.unix_date("crash_date"))
    w = Window.partitionBy("borough").orderBy("_day").rangeBetween(-(days - 1), 0)
    return d.select(
        "borough",
        "crash_date",
        F.sum("total_accidents").over(w).cast("bigint").alias("total_7d"),
        F.sum("serious_accidents").over(w).cast("bigint").alias("serious_7d"),
    )


def rolling_serious_7d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_serious_7d(_accidents(spark, data_dir))


MONTHLY_YOY_SQL = """
WITH m AS (
  SELECT CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month,
         count(*) FILTER (WHERE severity = 1) AS s
  FROM crash_records WHERE crash_date IS NOT NULL GROUP BY 1, 2)
SELECT m.year, m.month, m.s AS serious_accidents, p.s AS prior_year_serious,
       m.s - p.s AS change
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
"""


def monthly_yoy(accidents: DataFrame) -> DataFrame:
    """Serious crashes per month beside the same month a year earlier."""
    m = accidents.where(F.col("crash_date").isNotNull()).groupBy(
        F.year("crash_date").alias("year"), F.month("crash_date").alias("month")
    ).agg(serious_count().alias("serious_accidents"))
    prior = m.select(
        (F.col("year") + 1).alias("year"),
        "month",
        F.col("serious_accidents").alias("prior_year_serious"),
    )
    return (
        m.join(prior, ["year", "month"], "left")
        .withColumn("change", F.col("serious_accidents") - F.col("prior_year_serious"))
        .select("year", "month", "serious_accidents", "prior_year_serious", "change")
        .orderBy("year", "month")
    )


def monthly_yoy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_yoy(_accidents(spark, data_dir))


HOUR_WEEKDAY_MATRIX_SQL = f"""
SELECT CAST(dayofweek(crash_datetime) AS INTEGER) AS day_of_week,
       CAST(hour(crash_datetime) AS INTEGER) AS hour,
       count(*) AS total_accidents, {_S} AS serious_accidents
FROM crash_records WHERE crash_datetime IS NOT NULL GROUP BY 1, 2
"""


def hour_weekday_matrix(accidents: DataFrame) -> DataFrame:
    """Crashes and serious crashes per weekday (0 = Sunday) and hour."""
    return _counts(
        accidents.where(F.col("crash_datetime").isNotNull()),
        (F.dayofweek("crash_datetime") - 1).alias("day_of_week"),
        F.hour("crash_datetime").alias("hour"),
    ).orderBy("day_of_week", "hour")


def hour_weekday_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hour_weekday_matrix(_accidents(spark, data_dir))


CASUALTY_TOTALS_BY_BOROUGH_YEAR_SQL = f"""
SELECT borough, CAST(year(crash_date) AS INTEGER) AS year, count(*) AS crashes,
       CAST(coalesce(sum(num_injuries), 0) AS BIGINT) AS injured,
       CAST(coalesce(sum(num_deaths), 0) AS BIGINT) AS killed, {_S} AS serious
FROM crash_records WHERE crash_date IS NOT NULL GROUP BY 1, 2
"""


def casualty_totals_by_borough_year(accidents: DataFrame) -> DataFrame:
    """Crashes, persons injured and killed, and serious crashes per borough
    (null is a group) and year."""
    return (
        accidents.where(F.col("crash_date").isNotNull())
        .groupBy("borough", F.year("crash_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("crashes"),
            F.coalesce(F.sum("num_injuries"), F.lit(0)).cast("bigint").alias("injured"),
            F.coalesce(F.sum("num_deaths"), F.lit(0)).cast("bigint").alias("killed"),
            serious_count().alias("serious"),
        )
        .orderBy(F.asc_nulls_last("borough"), "year")
    )


def casualty_totals_by_borough_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return casualty_totals_by_borough_year(_accidents(spark, data_dir))


WEEKEND_SEVERITY_SQL = f"""
SELECT CAST(CASE WHEN dayofweek(crash_datetime) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER)
         AS is_weekend,
       count(*) AS total_accidents, {_S} AS serious_accidents,
       {_pct(_S, 'count(*)')} AS serious_pct
FROM crash_records WHERE crash_datetime IS NOT NULL GROUP BY 1
"""


def weekend_severity(accidents: DataFrame) -> DataFrame:
    """Serious share on weekends (Saturday, Sunday) against weekdays."""
    g = _counts(
        accidents.where(F.col("crash_datetime").isNotNull()),
        F.when(F.dayofweek("crash_datetime").isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    )
    return g.withColumn(
        "serious_pct", pct_half_up("serious_accidents", "total_accidents")
    ).orderBy("is_weekend")


def weekend_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_severity(_accidents(spark, data_dir))


# --- data quality of stored crashes ----------------------------------------------------

ZERO_COORDINATE_CRASHES_SQL = """
SELECT borough, count(*) AS crashes,
       count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_coordinates,
       (count(*) FILTER (WHERE latitude = 0 AND longitude = 0)) / count(*) AS share
FROM crash_records GROUP BY borough
"""


def zero_coordinate_crashes(accidents: DataFrame) -> DataFrame:
    """Per borough (null is a group): crashes placed at exactly (0, 0)."""
    g = accidents.groupBy("borough").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if((F.col("latitude") == 0) & (F.col("longitude") == 0)).alias(
            "zero_coordinates"
        ),
    )
    return g.withColumn(
        "share", F.col("zero_coordinates").cast("double") / F.col("crashes")
    ).orderBy(F.asc_nulls_last("borough"))


def zero_coordinate_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_coordinate_crashes(_accidents(spark, data_dir))


ZIP_BOROUGH_CONFLICTS_SQL = """
SELECT zip_code, list_sort(list_distinct(list(borough))) AS boroughs, count(*) AS crashes
FROM crash_records WHERE zip_code IS NOT NULL AND borough IS NOT NULL
GROUP BY zip_code HAVING count(DISTINCT borough) >= 2
"""


def zip_borough_conflicts(accidents: DataFrame) -> DataFrame:
    """ZIP codes that crashes place in two or more borough spellings (exact text).

    The distinct set per ZIP is bounded by the number of borough spellings."""
    g = (
        accidents.where(F.col("zip_code").isNotNull() & F.col("borough").isNotNull())
        .groupBy("zip_code")
        .agg(
            F.sort_array(F.collect_set("borough")).alias("boroughs"),
            F.count(F.lit(1)).alias("crashes"),
        )
    )
    return g.where(F.size("boroughs") >= 2).orderBy("zip_code")


def zip_borough_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_borough_conflicts(_accidents(spark, data_dir))


# --- weather-linked reports -----------------------------------------------------------

def _per_weather_day(accidents: DataFrame) -> DataFrame:
    # Reduce the fact to one row per weather day before touching the weather table.
    return accidents.where(F.col("weather_id").isNotNull()).groupBy("weather_id").agg(
        F.count(F.lit(1)).alias("crashes"), serious_count().alias("serious")
    )


SEVERITY_BY_WEATHER_SQL = f"""
WITH j AS (
  SELECT w.weather_description, a.severity, a.weather_id
  FROM crash_records a JOIN weather_days w ON a.weather_id = w.weather_id)
SELECT weather_description, count(*) AS total_accidents, {_S} AS serious_accidents,
       {_pct(_S, 'count(*)')} AS serious_pct, count(DISTINCT weather_id) AS days
FROM j GROUP BY weather_description ORDER BY serious_pct DESC, weather_description
"""


def severity_by_weather(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Serious share per stored weather description over crashes linked to a
    stored day; ``days`` counts the distinct days behind each description."""
    per_day = _per_weather_day(accidents)
    w = weather.select("weather_id", "weather_description")
    j = join_dimension(per_day, w, "weather_id")
    g = j.groupBy("weather_description").agg(
        F.sum("crashes").cast("bigint").alias("total_accidents"),
        F.sum("serious").cast("bigint").alias("serious_accidents"),
        F.count(F.lit(1)).alias("days"),
    )
    return g.select(
        "weather_description",
        "total_accidents",
        "serious_accidents",
        pct_half_up("serious_accidents", "total_accidents").alias("serious_pct"),
        "days",
    ).orderBy(F.desc("serious_pct"), "weather_description")


def severity_by_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_by_weather(_accidents(spark, data_dir), _weather(spark, data_dir))


SEVERITY_BY_PRECIPITATION_SQL = f"""
WITH j AS (
  SELECT CASE WHEN w.precipitation IS NULL THEN 'unknown'
              WHEN w.precipitation > 0 THEN 'wet' ELSE 'dry' END AS condition,
         a.severity, a.weather_id
  FROM crash_records a JOIN weather_days w ON a.weather_id = w.weather_id)
SELECT condition, count(*) AS total_accidents, {_S} AS serious_accidents,
       {_pct(_S, 'count(*)')} AS serious_pct,
       count(*) / count(DISTINCT weather_id) AS avg_crashes_per_day
FROM j GROUP BY condition
"""


def severity_by_precipitation(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Serious share on wet (precipitation > 0), dry (0) and unmeasured days."""
    per_day = _per_weather_day(accidents)
    w = weather.select(
        "weather_id",
        F.when(F.col("precipitation").isNull(), "unknown")
        .when(F.col("precipitation") > 0, "wet")
        .otherwise("dry")
        .alias("condition"),
    )
    g = join_dimension(per_day, w, "weather_id").groupBy("condition").agg(
        F.sum("crashes").cast("bigint").alias("total_accidents"),
        F.sum("serious").cast("bigint").alias("serious_accidents"),
        F.count(F.lit(1)).alias("_days"),
    )
    return g.select(
        "condition",
        "total_accidents",
        "serious_accidents",
        pct_half_up("serious_accidents", "total_accidents").alias("serious_pct"),
        (F.col("total_accidents").cast("double") / F.col("_days")).alias("avg_crashes_per_day"),
    ).orderBy("condition")


def severity_by_precipitation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_by_precipitation(_accidents(spark, data_dir), _weather(spark, data_dir))


DAILY_CRASH_WEATHER_SQL = """
WITH c AS (
  SELECT weather_id, count(*) AS crashes, count(*) FILTER (WHERE severity = 1) AS serious
  FROM crash_records WHERE weather_id IS NOT NULL GROUP BY weather_id)
SELECT w.date, w.temp_max, w.temp_min, w.precipitation, w.weather_description,
       coalesce(c.crashes, 0) AS crashes, coalesce(c.serious, 0) AS serious
FROM weather_days w LEFT JOIN c ON c.weather_id = w.weather_id
"""


def daily_crash_weather(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per stored weather day with its crash and serious-crash counts."""
    per_day = _per_weather_day(accidents)
    j = weather.join(per_day, "weather_id", "left")
    return j.select(
        "date",
        "temp_max",
        "temp_min",
        "precipitation",
        "weather_description",
        F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
        F.coalesce("serious", F.lit(0)).cast("bigint").alias("serious"),
    ).orderBy("date")


def daily_crash_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_crash_weather(_accidents(spark, data_dir), _weather(spark, data_dir))


AUDIT_STORED_CONSTRAINTS_SQL = """
SELECT 'accidents_id_null' AS rule, count(*) FILTER (WHERE accident_id IS NULL) AS violations
FROM crash_records
UNION ALL SELECT 'accidents_id_repeated', count(accident_id) - count(DISTINCT accident_id) FROM crash_records
UNION ALL SELECT 'accidents_datetime_null', count(*) FILTER (WHERE crash_datetime IS NULL) FROM crash_records
UNION ALL SELECT 'accidents_date_null', count(*) FILTER (WHERE crash_date IS NULL) FROM crash_records
UNION ALL SELECT 'accidents_weather_orphan', count(*) FROM crash_records a
  WHERE weather_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM weather_days w WHERE w.weather_id = a.weather_id)
UNION ALL SELECT 'weather_id_null', count(*) FILTER (WHERE weather_id IS NULL) FROM weather_days
UNION ALL SELECT 'weather_id_repeated', count(weather_id) - count(DISTINCT weather_id) FROM weather_days
UNION ALL SELECT 'weather_date_null', count(*) FILTER (WHERE date IS NULL) FROM weather_days
UNION ALL SELECT 'weather_date_repeated', count(date) - count(DISTINCT date) FROM weather_days
"""


def _key_violations(df: DataFrame, key: str, name: str, not_null: dict[str, str] | None = None) -> DataFrame:
    """Null keys, rows beyond the first per key, and nulls in the columns of
    ``not_null`` (rule to column), from one scan and one grouped aggregate."""
    nulls = {rule: F.count_if(F.col(c).isNull()).alias(rule) for rule, c in (not_null or {}).items()}
    per_key = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"), *nulls.values())
    known = F.col("_key").isNotNull()
    counts = {
        f"{name}_null": F.when(~known, F.col("_n")),
        f"{name}_repeated": F.when(known, F.col("_n") - 1),
        **{rule: F.col(rule) for rule in nulls},
    }
    totals = per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(rule) for rule, c in counts.items()])
    return totals.unpivot([], list(counts), "rule", "violations")


def audit_stored_constraints(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Violations per key, uniqueness, not-null and reference rule of the
    stored tables, one row per rule (0 included)."""
    times = {"accidents_datetime_null": "crash_datetime", "accidents_date_null": "crash_date"}
    orphans = find_orphans(accidents, weather).agg(F.count(F.lit(1)).alias("violations"))
    return (
        _key_violations(accidents, "accident_id", "accidents_id", times)
        .unionByName(orphans.select(F.lit("accidents_weather_orphan").alias("rule"), "violations"))
        .unionByName(_key_violations(weather, "weather_id", "weather_id"))
        .unionByName(_key_violations(weather, "date", "weather_date"))
    )


def audit_stored_constraints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_stored_constraints(_accidents(spark, data_dir), _weather(spark, data_dir))


# --- per-borough monthly trend ---------------------------------------------------

BOROUGH_MONTH_TREND_SQL = f"""
WITH m AS (
  SELECT borough, CAST(year(crash_date) AS INTEGER) AS year,
         CAST(month(crash_date) AS INTEGER) AS month,
         count(*) AS total_accidents, {_S} AS serious_accidents
  FROM crash_records WHERE crash_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.borough, a.year, a.month, a.total_accidents, a.serious_accidents,
       p.serious_accidents AS prior_month_serious,
       a.serious_accidents - p.serious_accidents AS change
FROM m a LEFT JOIN m p
  ON a.borough IS NOT DISTINCT FROM p.borough
 AND p.year * 12 + p.month = a.year * 12 + a.month - 1
"""


def borough_month_trend(accidents: DataFrame) -> DataFrame:
    """All and serious crashes per borough (null is a group) and calendar
    month, with the serious count of the calendar month before and the change.

    The month before is null when that borough has no stored crash in it.
    The previous row comes from a window over the aggregated rows, which hold
    one row per borough and month whatever the data size, and it counts only
    when it is the calendar month directly before."""
    monthly = accidents.where(F.col("crash_date").isNotNull()).groupBy(
        "borough",
        F.year("crash_date").alias("year"),
        F.month("crash_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("total_accidents"),
        serious_count().alias("serious_accidents"),
    )
    index = F.col("year") * 12 + F.col("month")
    previous = Window.partitionBy("borough").orderBy(index)
    prior = F.when(
        F.lag(index).over(previous) == index - 1, F.lag("serious_accidents").over(previous)
    )
    return (
        monthly.withColumn("prior_month_serious", prior)
        .withColumn("change", F.col("serious_accidents") - F.col("prior_month_serious"))
        .orderBy(F.asc_nulls_last("borough"), "year", "month")
    )


def borough_month_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_month_trend(_accidents(spark, data_dir))


# --- severity after wet and dry days ------------------------------------------------

WEATHER_LAG_SEVERITY_SQL = f"""
WITH d AS (
  SELECT crash_date, count(*) AS crashes, {_S} AS serious
  FROM crash_records WHERE crash_date IS NOT NULL GROUP BY crash_date),
w AS (
  SELECT date, max(precipitation) AS precipitation, true AS stored
  FROM weather_days WHERE date IS NOT NULL GROUP BY date),
j AS (
  SELECT CASE WHEN w.stored IS NULL THEN 'no_prior_day'
              WHEN w.precipitation IS NULL THEN 'after_unmeasured'
              WHEN w.precipitation > 0 THEN 'after_wet' ELSE 'after_dry' END AS prior_day,
         d.crashes, d.serious
  FROM d LEFT JOIN w ON w.date = CAST(d.crash_date - INTERVAL 1 DAY AS DATE))
SELECT prior_day, CAST(sum(crashes) AS BIGINT) AS total_accidents,
       CAST(sum(serious) AS BIGINT) AS serious_accidents,
       {_pct('sum(serious)', 'sum(crashes)')} AS serious_pct, count(*) AS days
FROM j GROUP BY prior_day
"""

AFTER_WET, AFTER_DRY = "after_wet", "after_dry"
AFTER_UNMEASURED, NO_PRIOR_DAY = "after_unmeasured", "no_prior_day"


def weather_lag_severity(accidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Serious share of crashes by the weather of the calendar day before.

    Each crash day is linked to the stored weather of the previous date:
    ``after_wet`` when precipitation was above zero, ``after_dry`` when it was
    zero, ``after_unmeasured`` when it was not measured and ``no_prior_day``
    when no weather is stored for that date.  A date stored more than once
    counts as wet when any of its rows is.  Crashes are reduced to one row per
    day before the join, so the join sides are bounded by the calendar."""
    per_day = accidents.where(F.col("crash_date").isNotNull()).groupBy("crash_date").agg(
        F.count(F.lit(1)).alias("crashes"), serious_count().alias("serious")
    )
    prior = (
        weather.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.max("precipitation").alias("precipitation"))
        .select(
            F.date_add("date", 1).alias("crash_date"),
            F.when(F.col("precipitation").isNull(), F.lit(AFTER_UNMEASURED))
            .when(F.col("precipitation") > 0, F.lit(AFTER_WET))
            .otherwise(F.lit(AFTER_DRY))
            .alias("prior_day"),
        )
    )
    joined = join_dimension(per_day, prior, "crash_date", "left").withColumn(
        "prior_day", F.coalesce("prior_day", F.lit(NO_PRIOR_DAY))
    )
    g = joined.groupBy("prior_day").agg(
        F.sum("crashes").cast("bigint").alias("total_accidents"),
        F.sum("serious").cast("bigint").alias("serious_accidents"),
        F.count(F.lit(1)).alias("days"),
    )
    return g.select(
        "prior_day",
        "total_accidents",
        "serious_accidents",
        pct_half_up("serious_accidents", "total_accidents").alias("serious_pct"),
        "days",
    ).orderBy("prior_day")


def weather_lag_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_lag_severity(_accidents(spark, data_dir), _weather(spark, data_dir))


# --- road classes ------------------------------------------------------------------

INJURY_RATE_BY_ROAD_CLASS_SQL = f"""
SELECT upper(regexp_extract(street_name, '(\\S+)\\s*$', 1)) AS road_class,
       count(*) AS total_accidents, {_S} AS serious_accidents,
       CAST(coalesce(sum(num_injuries), 0) AS BIGINT) AS injured,
       {_pct(_S, 'count(*)')} AS serious_pct,
       CAST(coalesce(sum(num_injuries), 0) AS DOUBLE) / count(*) AS injuries_per_crash
FROM crash_records
GROUP BY 1 HAVING count(*) >= 50
ORDER BY serious_pct DESC, road_class
"""


def injury_rate_by_road_class(accidents: DataFrame, min_crashes: int = 50) -> DataFrame:
    """Injuries and serious share per road class, for classes with at least
    ``min_crashes`` crashes.

    The road class is the last word of the stored street name, upper-cased
    (``AVENUE``, ``STREET``, ``EXPRESSWAY``...), so roads of one kind compare
    across the city whatever their names; a name without words gives the
    empty class."""
    road_class = F.upper(F.regexp_extract("street_name", r"(\S+)\s*$", 1))
    g = accidents.groupBy(road_class.alias("road_class")).agg(
        F.count(F.lit(1)).alias("total_accidents"),
        serious_count().alias("serious_accidents"),
        F.coalesce(F.sum("num_injuries"), F.lit(0)).cast("bigint").alias("injured"),
    )
    return (
        g.where(F.col("total_accidents") >= min_crashes)
        .select(
            "road_class",
            "total_accidents",
            "serious_accidents",
            "injured",
            pct_half_up("serious_accidents", "total_accidents").alias("serious_pct"),
            (F.col("injured").cast("double") / F.col("total_accidents")).alias(
                "injuries_per_crash"
            ),
        )
        .orderBy(F.desc("serious_pct"), "road_class")
    )


def injury_rate_by_road_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return injury_rate_by_road_class(_accidents(spark, data_dir))
