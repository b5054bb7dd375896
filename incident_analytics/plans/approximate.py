"""Approximate summaries of the accidents table with stated error bounds.

They trade exactness for one pass and bounded memory per task: a
HyperLogLog++ distinct count, frequent ZIP codes (``approx_top_k``), and
Greenwald-Khanna-style percentiles (``percentile_approx``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.functions.text import strip
from incident_analytics.sources.tables import CRASH_RECORDS, read_table


def _accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CRASH_RECORDS)


def approx_distinct_streets(accidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per borough: its rows and an estimate of its distinct streets (name
    without surrounding white space, case kept; empty and ``Unknown`` left out).
    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch;
    0.01 keeps the estimate within 5% far more often than 95% of the time.
    The estimate is capped at the row count, which it can never truly exceed."""
    street = strip(F.col("street_name"))
    named = F.when(street.isNotNull() & (street != "") & (street != "Unknown"), street)
    g = (
        accidents.where(F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("exact_rows"),
            F.approx_count_distinct(named, rsd).alias("_est"),
        )
    )
    return g.select(
        "borough", "exact_rows", F.least("_est", "exact_rows").cast("bigint").alias("distinct_streets")
    ).orderBy("borough")


def approx_distinct_streets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_streets(_accidents(spark, data_dir))


def approx_zip_heavy_hitters(
    accidents: DataFrame, share: float = 0.02, max_overcount: float = 0.005
) -> DataFrame:
    """ZIP codes holding at least ``share`` of all crashes, from one
    bounded-memory pass.  ``est_crashes`` never undercounts and overcounts by at
    most ``max_overcount`` of all rows, so every ZIP at or above ``share``
    appears and none below ``share - max_overcount`` does."""
    # At most 1 / (share - max_overcount) values can reach the bar; null may be one more.
    most = int(1 / (share - max_overcount)) + 2
    found = accidents.agg(
        F.count("*").alias("n"),
        F.expr(f"approx_top_k(zip_code, {most}, {int(8 / max_overcount)})").alias("top"),
    ).select("n", F.explode("top").alias("zip"))
    return (
        found.where(F.col("zip.item").isNotNull() & (F.col("zip.count") >= F.col("n") * share))
        .select(
            F.col("zip.item").alias("zip_code"),
            F.col("zip.count").alias("est_crashes"),
            (F.col("zip.count") / F.col("n")).alias("est_share"),
        )
        .orderBy(F.desc("est_crashes"), "zip_code")
    )


def approx_zip_heavy_hitters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_zip_heavy_hitters(_accidents(spark, data_dir))


def approx_crash_time_median(accidents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per borough, over serious crashes: the median and 90th percentile of the
    minute of day, each a value present in the data whose rank is within
    1 / ``accuracy`` of the exact rank (0.01% at the default)."""
    minute = F.hour("crash_datetime") * 60 + F.minute("crash_datetime")
    g = (
        accidents.where(
            (F.col("severity") == 1)
            & F.col("borough").isNotNull()
            & F.col("crash_datetime").isNotNull()
        )
        .groupBy("borough")
        .agg(
            F.count(F.lit(1)).alias("serious"),
            F.percentile_approx(minute, [0.5, 0.9], accuracy).alias("_q"),
        )
    )
    return g.select(
        "borough",
        "serious",
        F.col("_q")[0].cast("int").alias("median_minute"),
        F.col("_q")[1].cast("int").alias("p90_minute"),
    ).orderBy("borough")


def approx_crash_time_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_crash_time_median(_accidents(spark, data_dir))
