"""Reading the stored tables and raw inputs by name.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``crash_reports`` (raw crash export), ``weather_readings`` (raw weather feed),
``crash_records`` (the stored accidents table) and ``weather_days`` (the stored
weather table).  Column pruning and filters reach the Parquet scan through
Catalyst, so callers simply select what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRASH_REPORTS = "crash_reports"
WEATHER_READINGS = "weather_readings"
CRASH_RECORDS = "crash_records"
WEATHER_DAYS = "weather_days"

# Schema of the stored weather table.
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("weather_id", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("weather_description", T.StringType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("precipitation_type", T.StringType()),
        T.StructField("temp_max", T.DoubleType()),
        T.StructField("temp_min", T.DoubleType()),
    ]
)

# Schema of the stored accidents table.
ACCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("accident_id", T.LongType()),
        T.StructField("crash_datetime", T.TimestampNTZType()),
        T.StructField("crash_date", T.DateType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("street_type", T.StringType()),
        T.StructField("num_injuries", T.IntegerType()),
        T.StructField("num_deaths", T.IntegerType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("weather_id", T.IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``'s columns, in its order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
