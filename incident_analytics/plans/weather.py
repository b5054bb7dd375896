"""Weather feed jobs: typed readings, first reading per day, new day ids and
the quality summary of the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.sql_fragments import date_of, number_of, tok
from incident_analytics.operators.dedup import first_per_key
from incident_analytics.operators.joins import join_dimension
from incident_analytics.operators.ordering import with_position
from incident_analytics.sources.tables import (
    WEATHER_DAYS,
    WEATHER_READINGS,
    read_table,
)
from incident_analytics.sources.weather_feed import parse_weather_readings

_READING_DATE = date_of("datetime")


def _num(c: str) -> str:
    return number_of(c)


PARSE_WEATHER_READINGS_SQL = f"""
SELECT src_order, {_READING_DATE} AS date, {_num('tmax')} AS temp_max,
       {_num('min_temp')} AS temp_min, {_num('precip')} AS precipitation,
       coalesce({tok('conditions')}, 'Unknown') AS weather_description,
       coalesce({tok('preciptype')}, 'Unknown') AS precipitation_type
FROM weather_readings
"""


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_weather_readings(read_table(spark, data_dir, WEATHER_READINGS))


def parse_weather_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings(spark, data_dir)


KEEP_FIRST_READING_SQL = f"""
WITH r AS (SELECT src_order, {_READING_DATE} AS date FROM weather_readings)
SELECT date, min(src_order) AS src_order, count(*) AS readings
FROM r WHERE date IS NOT NULL GROUP BY date
"""


def keep_first_reading(typed: DataFrame) -> DataFrame:
    """Per readable date: the first reading's src_order and how many readable
    readings the date has.  Measures are never averaged across readings."""
    return (
        typed.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.min("src_order").alias("src_order"), F.count(F.lit(1)).alias("readings"))
    )


def keep_first_reading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keep_first_reading(readings(spark, data_dir))


def first_readings(typed: DataFrame) -> DataFrame:
    """The full first readable reading of each date."""
    return first_per_key(typed.where(F.col("date").isNotNull()), "date")


ASSIGN_WEATHER_IDS_SQL = f"""
WITH r AS (SELECT src_order, {_READING_DATE} AS date FROM weather_readings),
f AS (SELECT date, min(src_order) AS first_src_order FROM r WHERE date IS NOT NULL GROUP BY date),
m AS (SELECT coalesce(max(weather_id), 0) AS m FROM weather_days)
SELECT date, first_src_order,
       CAST(m.m + row_number() OVER (ORDER BY first_src_order) AS INTEGER) AS weather_id
FROM f, m
"""


def max_weather_id(weather: DataFrame) -> int:
    """Highest stored weather id, 0 for an empty table."""
    return weather.agg(F.coalesce(F.max("weather_id"), F.lit(0)).alias("m")).collect()[0]["m"]


def assign_weather_ids(new_days: DataFrame, start_after: int, order: str = "first_src_order") -> DataFrame:
    """Numbers new days ``start_after + 1, start_after + 2, ...`` in feed order."""
    positioned = with_position(new_days, [F.col(order)], name="_pos")
    return positioned.withColumn(
        "weather_id", (F.lit(start_after) + F.col("_pos")).cast("int")
    ).drop("_pos")


def assign_weather_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = keep_first_reading(readings(spark, data_dir)).select(
        "date", F.col("src_order").alias("first_src_order")
    )
    m = max_weather_id(read_table(spark, data_dir, WEATHER_DAYS))
    return assign_weather_ids(firsts, m).select("date", "first_src_order", "weather_id")


WEATHER_QUALITY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT src_order, {_READING_DATE} AS date,
         ({_num('tmax')} IS NULL OR {_num('min_temp')} IS NULL OR {_num('precip')} IS NULL)
           AS missing
  FROM weather_readings),
o AS (
  SELECT CASE WHEN date IS NULL THEN 'bad_date'
              WHEN row_number() OVER (PARTITION BY date ORDER BY src_order) > 1 THEN 'later_reading'
              ELSE 'kept' END AS outcome, missing
  FROM r)
SELECT outcome, count(*) AS readings, count(*) FILTER (WHERE missing) AS missing_measures
FROM o GROUP BY outcome
"""


def weather_quality_summary(typed: DataFrame) -> DataFrame:
    """Readings per fate (bad_date, later_reading, kept) and, of those, how many
    lack at least one measure."""
    missing = (
        F.col("temp_max").isNull() | F.col("temp_min").isNull() | F.col("precipitation").isNull()
    )
    firsts = keep_first_reading(typed).select("date", F.col("src_order").alias("_first"))
    # One row per readable date: broadcast when the count allows it.
    j = join_dimension(typed, firsts, "date", "left")
    outcome = (
        F.when(F.col("date").isNull(), "bad_date")
        .when(F.col("src_order") != F.col("_first"), "later_reading")
        .otherwise("kept")
    )
    return (
        j.groupBy(outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(missing).alias("missing_measures"))
        .orderBy("outcome")
    )


def weather_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_quality_summary(readings(spark, data_dir))
