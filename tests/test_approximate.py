"""Approximate summaries checked against exact answers from DuckDB."""

from __future__ import annotations

import os

import pytest

from incident_analytics.plans import approximate as A
from tests.conftest import data_root, duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_distinct_streets_within_five_percent(spark, data_dir):
    _, exact = duckdb_rows(
        data_dir,
        """SELECT borough, count(*), count(DISTINCT CASE WHEN s <> '' AND s <> 'Unknown' THEN s END)
           FROM (SELECT borough, regexp_replace(street_name, '^\\s+|\\s+$', '', 'g') AS s
                 FROM crash_records WHERE borough IS NOT NULL) GROUP BY borough""",
    )
    got = {r["borough"]: r for r in A.approx_distinct_streets_job(spark, data_dir).collect()}
    assert set(got) == {b for b, _, _ in exact}
    for borough, rows, distinct in exact:
        assert got[borough]["exact_rows"] == rows
        est = got[borough]["distinct_streets"]
        assert est <= rows
        assert abs(est - distinct) <= 0.05 * distinct + 1


def test_zip_heavy_hitters_bounds(spark, data_dir):
    _, n_rows = duckdb_rows(data_dir, "SELECT count(*) FROM crash_records")
    n = n_rows[0][0]
    _, exact = duckdb_rows(
        data_dir, "SELECT zip_code, count(*) FROM crash_records WHERE zip_code IS NOT NULL GROUP BY 1"
    )
    true = dict(exact)
    got = {r["zip_code"]: r for r in A.approx_zip_heavy_hitters_job(spark, data_dir).collect()}
    for z, c in true.items():
        if c >= 0.02 * n:
            assert z in got
        if c < 0.015 * n:
            assert z not in got
    for z, r in got.items():
        assert true[z] <= r["est_crashes"] <= true[z] + 0.005 * n
        assert r["est_share"] == pytest.approx(r["est_crashes"] / n)


def test_a_hot_value_among_many_keeps_its_bounds(spark):
    # Made-up skewed values: one value holds a third of the rows.
    values = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(6000)] + [(None,)] * 500
    df = spark.createDataFrame(values, "zip_code STRING").repartition(5)
    (row,) = A.approx_zip_heavy_hitters(df).collect()
    assert row.zip_code == "hot" and 3000 <= row.est_crashes <= 3000 + 0.005 * 9500


def test_crash_time_percentiles_rank_error(spark, data_dir):
    _, rows = duckdb_rows(
        data_dir,
        """SELECT borough, list(hour(crash_datetime) * 60 + minute(crash_datetime) ORDER BY 1)
           FROM crash_records WHERE severity = 1 AND borough IS NOT NULL
             AND crash_datetime IS NOT NULL GROUP BY borough""",
    )
    got = {r["borough"]: r for r in A.approx_crash_time_median_job(spark, data_dir).collect()}
    for borough, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[borough]
        assert r["serious"] == n
        for q, col in ((0.5, "median_minute"), (0.9, "p90_minute")):
            v = r[col]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
