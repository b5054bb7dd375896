"""Typing and validity rules for raw crash lines.

A line is valid when its date reads (month/day/year or ISO, after cutting at
the first space or ``T``), its time of day reads (``H:MM`` or ``H:MM:SS``
within a day) and both coordinates are finite numbers.  ``reason`` names the
first rule a line fails: ``bad_date``, ``bad_time`` or ``bad_coordinates``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incident_analytics.functions.dates import with_date_and_datetime
from incident_analytics.functions.measures import severity_label
from incident_analytics.functions.numbers import finite_number, whole_count
from incident_analytics.functions.text import is_blank
from incident_analytics.sources.raw_reports import read_crash_reports

BAD_DATE = "bad_date"
BAD_TIME = "bad_time"
BAD_COORDINATES = "bad_coordinates"


def failure_reason(date, time_ok, lat, lon):
    """The first validity rule a typed line fails, or null.

    ``time_ok`` says whether the time of day reads; with a readable date that
    is exactly when the combined date-time exists.  Each input is referenced
    once, so a filter on the reason stays cheap when pushed to the scan.
    """
    return (
        F.when(date.isNull(), F.lit(BAD_DATE))
        .when(~time_ok, F.lit(BAD_TIME))
        .when(lat.isNull() | lon.isNull(), F.lit(BAD_COORDINATES))
    )


def street_name(on_street, off_street):
    """On-street name as received unless null or only white space; else the
    off-street name as received; else ``Unknown``.  Nothing is trimmed."""
    return (
        F.when(on_street.isNotNull() & ~is_blank(on_street), on_street)
        .when(off_street.isNotNull(), off_street)
        .otherwise(F.lit("Unknown"))
    )


def typed_lines(reports: DataFrame, *more: str) -> DataFrame:
    """Each normalized crash line with its typed values and validity, and ``more`` of its
    text columns, in lower case.

    ``reports`` is the output of ``read_crash_reports``.  Counts and streets are
    typed lazily by the callers that need them (a count that is not a number
    stops the job, so it must only be typed where the load uses it).
    """
    lat = finite_number(F.col("LATITUDE"))
    lon = finite_number(F.col("LONGITUDE"))
    parsed = with_date_and_datetime(
        reports, "CRASH_DATE", "CRASH_TIME", "_date", "_datetime", "_time_ok"
    )
    return parsed.select(
        F.col("SRC_ORDER").alias("src_order"),
        F.col("COLLISION_ID").alias("collision_id"),
        F.col("_date").alias("crash_date"),
        F.col("_datetime").alias("crash_datetime"),
        lat.alias("latitude"),
        lon.alias("longitude"),
        F.col("_time_ok"),
        F.col("BOROUGH").alias("borough"),
        F.col("ZIP_CODE").alias("zip_code"),
        F.col("ON_STREET_NAME").alias("on_street_name"),
        F.col("OFF_STREET_NAME").alias("off_street_name"),
        F.col("NUMBER_OF_PERSONS_INJURED").alias("injured_text"),
        F.col("NUMBER_OF_PERSONS_KILLED").alias("killed_text"),
        *[F.col(c).alias(c.lower()) for c in more],
    ).select(
        "src_order",
        "collision_id",
        "crash_date",
        "crash_datetime",
        "latitude",
        "longitude",
        failure_reason(
            F.col("crash_date"), F.col("_time_ok"), F.col("latitude"), F.col("longitude")
        ).alias("reason"),
        "borough",
        "zip_code",
        "on_street_name",
        "off_street_name",
        "injured_text",
        "killed_text",
        *[c.lower() for c in more],
    )


def with_casualties(lines: DataFrame) -> DataFrame:
    """Adds ``num_injuries``, ``num_deaths`` (null gives 0) and ``severity``."""
    inj = whole_count(F.col("injured_text"), "number_of_persons_injured")
    dead = whole_count(F.col("killed_text"), "number_of_persons_killed")
    return (
        lines.withColumn("num_injuries", inj)
        .withColumn("num_deaths", dead)
        .withColumn("severity", severity_label(F.col("num_deaths"), F.col("num_injuries")))
    )


def typed_reports(raw: DataFrame, *more: str) -> DataFrame:
    """Raw export → normalized → typed lines with validity."""
    return typed_lines(read_crash_reports(raw, *more), *more)


def where_typed(lines: DataFrame, condition: Column) -> DataFrame:
    """The typed ``lines`` that meet ``condition``, a rule on their typed values.

    Spark moves a plain filter below the typing, where it types each line once more, in a
    method too long for the JVM to compile.  It moves no filter past a running number."""
    numbered = lines.withColumn("_number", F.monotonically_increasing_id())
    return numbered.where((F.col("_number") >= 0) & condition).drop("_number")


def valid_lines(raw: DataFrame, *more: str) -> DataFrame:
    """Only the lines that pass every validity rule."""
    return where_typed(typed_reports(raw, *more), F.col("reason").isNull())
