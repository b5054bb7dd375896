"""Corrected re-sends, late weather, and the store's changes of stored rows."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from incident_analytics.plans import corrections as C
from incident_analytics.plans.ingest import ACCIDENTS, ingest_crashes, ingest_weather, store_over
from incident_analytics.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (C.apply_report_corrections_job, C.APPLY_REPORT_CORRECTIONS_SQL),
        (C.backfill_crashes_job, C.BACKFILL_CRASHES_SQL),
    ],
)
def test_job_matches_sql(spark, folder, job, sql):
    path = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def test_a_second_run_changes_nothing(spark, small_dir):
    store = store_over(spark, small_dir, "twice")
    raw = read_table(spark, small_dir, "crash_reports")
    ingest_crashes(store, raw, "early")
    ingest_weather(store, read_table(spark, small_dir, "weather_readings"), "weather")
    assert C.backfill_crashes(store, raw, "one").count() > 0
    assert C.backfill_crashes(store, raw, "two").count() == 0
    before = store.read(ACCIDENTS)
    old = sorted(map(str, before.collect()))
    assert C.apply_report_corrections(store, raw).count() > 0
    # A reader that began before the corrections still sees the table as it was.
    assert sorted(map(str, before.collect())) == old
    after = sorted(map(str, store.read(ACCIDENTS).collect()))
    assert after != old
    assert C.apply_report_corrections(store, raw).count() == 0
    assert sorted(map(str, store.read(ACCIDENTS).collect())) == after
