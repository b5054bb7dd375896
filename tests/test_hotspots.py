"""Clusters, the clustered layout, the combined reports and the chart data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incident_analytics.plans import hotspots as H
from incident_analytics.plans import reports as R
from incident_analytics.session import fresh_folder
from incident_analytics.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root


def test_clusters_of_serious_crashes(spark):
    # Made-up crashes: two places, a failed geocode, a missing latitude and a minor crash.
    rows = [(1, 40.5, -73.5)] * 3 + [(1, 41.0, -74.0)] * 2 + [(1, 0.0, 0.0), (1, None, -73.5), (0, 45.0, -70.0)]
    crashes = spark.createDataFrame(rows, "severity INT, latitude DOUBLE, longitude DOUBLE")
    got = H.kmeans_serious_hotspots(crashes, k=2).collect()
    assert [r.crashes for r in got] == [3, 2]
    assert [r.center_latitude for r in got] == pytest.approx([40.5, 41.0])
    assert [r.center_longitude for r in got] == pytest.approx([-73.5, -74.0])
    assert [r.mean_distance for r in got] == pytest.approx([0, 0], abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clustered_layout_keeps_every_row(spark, folder):
    path = f"{data_root()}/{folder}"
    assert_same_rows(H.write_clustered_job(spark, path), path, H.WRITE_CLUSTERED_SQL)


def test_clustered_layout_of_an_empty_table(spark, small_dir):
    none = read_table(spark, small_dir, "crash_records").limit(0)
    assert H.write_clustered(none, fresh_folder(spark, "none")).count() == 0


def test_date_and_severity_filters_read_only_their_folders(spark, small_dir, capsys):
    crashes = read_table(spark, small_dir, "crash_records")
    first, last = dt.date(2019, 11, 15), dt.date(2020, 2, 10)
    wanted = H.crashes_between(H.write_clustered_job(spark, small_dir), first, last).where("severity = 1")
    wanted.explain()
    filters = capsys.readouterr().out.split("PartitionFilters: [")[1].split("]")[0]
    assert "crash_year" in filters and "severity" in filters
    expected = crashes.where(F.col("crash_date").between(first, last) & (F.col("severity") == 1))
    ids = lambda rows: sorted(r.accident_id for r in rows.select("accident_id").collect())
    assert ids(wanted) == ids(expected)


def test_combined_reports_write_each_result(spark, small_dir):
    crashes = read_table(spark, small_dir, "crash_records")
    listed = H.hotspot_reports(crashes, fresh_folder(spark, "reports")).collect()
    assert [r.report for r in listed] == list(H.HOTSPOT_REPORTS)
    for r in listed:
        expected = H.HOTSPOT_REPORTS[r.report](crashes).collect()
        assert r.rows == len(expected)
        assert sorted(map(str, spark.read.parquet(r.path).collect())) == sorted(map(str, expected))


def test_chart_data(spark, small_dir):
    crashes = read_table(spark, small_dir, "crash_records")
    rows = H.figure_data(crashes, num_trees=3, max_depth=3).collect()
    values = {(r.chart, r.category, r.measure): r.value for r in rows}
    assert len(values) == len(rows)
    hourly = {str(r.hour): r["count"] for r in R.hourly_counts(R.chart_input(crashes)).collect()}
    assert {c: v for (chart, c, _), v in values.items() if chart == "hourly_accidents"} == hourly
    models = {key[1:] for key in values if key[0] == "model_performance"}
    assert models == {(m, s) for m in ("logistic", "forest") for s in ("precision", "recall")}
