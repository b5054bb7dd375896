"""Changes of crashes that earlier loads stored: corrected reports, and crashes whose
weather arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.operators.dedup import first_per_key
from incident_analytics.operators.validate import valid_lines, with_casualties
from incident_analytics.plans.crash_export import link_weather
from incident_analytics.plans.ingest import (
    ACCIDENTS,
    ALL_DAYS_CTE,
    CRASH_LINES_CTE,
    INGEST_CRASHES_SQL,
    WEATHER,
    accident_rows,
    ingest_crashes,
    ingest_weather,
    prepare_crash_batch,
    store_over,
)
from incident_analytics.session import fresh_folder
from incident_analytics.sources.store import TableStore
from incident_analytics.sources.tables import (
    ACCIDENTS_SCHEMA,
    CRASH_REPORTS,
    WEATHER_READINGS,
    read_table,
)

APPLY_REPORT_CORRECTIONS_SQL = f"""
WITH {ALL_DAYS_CTE}, {CRASH_LINES_CTE},
before AS (SELECT * FROM crash_records UNION ALL SELECT * FROM ({INGEST_CRASHES_SQL})),
latest AS (
  SELECT ct.accident_id, ct.crash_datetime, ct.crash_date, ct.borough, ct.zip_code, ct.latitude,
         ct.longitude, ct.street_name, 'ON_STREET' AS street_type, ct.num_injuries, ct.num_deaths,
         ct.severity, d.weather_id
  FROM ct JOIN all_days d ON d.date = ct.crash_date WHERE ct.reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY ct.accident_id ORDER BY ct.src_order DESC) = 1),
after AS (
  SELECT * FROM latest
  UNION ALL SELECT * FROM before WHERE accident_id NOT IN (SELECT accident_id FROM latest))
SELECT a.*, b.accident_id IS NULL AS corrected
FROM after a LEFT JOIN (SELECT DISTINCT * FROM before) b
  ON {" AND ".join(f"a.{f.name} IS NOT DISTINCT FROM b.{f.name}" for f in ACCIDENTS_SCHEMA.fields)}
"""


def latest_reports(raw: DataFrame, weather: DataFrame) -> DataFrame:
    """The last valid line per crash id whose day has weather, as an accidents row."""
    valid = with_casualties(valid_lines(raw))
    valid = valid.withColumn("accident_id", F.col("collision_id").try_cast("bigint"))
    linked = link_weather(valid.drop("collision_id", "reason"), weather)
    # The last line is the first one in falling order.
    linked = linked.withColumn("src_order", -F.col("src_order"))
    return accident_rows(first_per_key(linked, "accident_id"))


def apply_report_corrections(store: TableStore, raw: DataFrame) -> DataFrame:
    """Brings stored crashes up to date with the latest valid report of each, and adds
    crashes that are not stored yet.  Returns the new or changed rows.

    Readers see the table before or after all corrections.  Reports that say what is
    stored change nothing, so a second run leaves the table as it is."""
    latest = latest_reports(raw, store.read(WEATHER))
    stored = store.read(ACCIDENTS).select(
        F.col("accident_id"), F.struct(*ACCIDENTS_SCHEMA.names).alias("stored")
    )
    same = F.struct(*ACCIDENTS_SCHEMA.names).eqNullSafe(F.col("stored"))
    changed = latest.join(stored, "accident_id", "left").where(~same).select(*ACCIDENTS_SCHEMA.names)
    folder = fresh_folder(store.spark, "corrections")
    changed.write.parquet(folder)
    changed = store.spark.read.schema(ACCIDENTS_SCHEMA).parquet(folder)
    if not changed.isEmpty():
        store.put(ACCIDENTS, changed, "accident_id")
    return changed


def apply_report_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export, then applies its corrected re-sends; every stored crash
    afterwards, and whether a correction changed or added it."""
    store = store_over(spark, data_dir, "corrections")
    ingest_weather(store, read_table(spark, data_dir, WEATHER_READINGS), "weather_readings")
    raw = read_table(spark, data_dir, CRASH_REPORTS)
    ingest_crashes(store, raw, "crash_reports")
    changed = apply_report_corrections(store, raw).select("accident_id", F.lit(True).alias("corrected"))
    accidents = store.read(ACCIDENTS).join(changed, "accident_id", "left")
    return accidents.select(*ACCIDENTS_SCHEMA.names, F.coalesce("corrected", F.lit(False)).alias("corrected"))


BACKFILL_CRASHES_SQL = f"""
SELECT * FROM ({INGEST_CRASHES_SQL}) WHERE crash_date NOT IN (SELECT date FROM weather_days)
"""


def backfill_crashes(store: TableStore, raw: DataFrame, batch_id: str) -> DataFrame:
    """Adds the crashes of an export loaded earlier whose days had no weather then.

    Only the first valid line of an id counts, so a crash that is stored is not added
    again for a later line with another date.  A second backfill adds nothing."""
    batch = prepare_crash_batch(raw, store.read(WEATHER))
    stored = store.read(ACCIDENTS).select("accident_id")
    added, rows = store.append(ACCIDENTS, batch.join(stored, "accident_id", "left_anti"), batch_id)
    print(f"accidents: {rows} crashes added")
    return added


def backfill_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the export before the new weather has arrived, then the weather, then the
    crashes that had to wait for it."""
    store = store_over(spark, data_dir, "backfill")
    raw = read_table(spark, data_dir, CRASH_REPORTS)
    ingest_crashes(store, raw, "crash_reports")
    ingest_weather(store, read_table(spark, data_dir, WEATHER_READINGS), "weather_readings")
    return backfill_crashes(store, raw, "crash_reports-backfill")
