"""Significant cells, repeated sites and filled boroughs."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from incident_analytics.plans import sites as S
from tests.conftest import assert_same_rows, data_root

JOBS = [
    (S.hotspot_significance_job, S.HOTSPOT_SIGNIFICANCE_SQL),
    (S.repeat_crash_sites_job, S.REPEAT_CRASH_SITES_SQL),
    (S.fill_missing_boroughs_job, S.FILL_MISSING_BOROUGHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    path = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


CRASH = "accident_id LONG, crash_datetime TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, severity INT, borough STRING"


def crashes(spark, rows):
    return spark.createDataFrame(rows, CRASH)


def test_near_crashes_across_cells_and_the_date_line(spark):
    """Made-up crashes around places where cells or the map end."""
    day = dt.datetime(2020, 6, 1, 12)
    rows, want = [], {}
    for i, (lat, lon) in enumerate([(40.5, -73.5), (0.0, 180.0), (89.9999, 10.0), (-33.001, 0.0)]):
        step = 249 / 6_371_000 * 180 / math.pi
        other = -179.9999 if lon == 180 else lon
        rows += [(10 * i, day, lat, lon, 1, None), (10 * i + 1, day - dt.timedelta(365), lat - step, other, 1, None)]
        rows += [(10 * i + 2, day - dt.timedelta(365, 60), lat, lon, 1, None)]
        rows += [(10 * i + 3, day - dt.timedelta(1), lat - 1.01 * step, lon, 1, None), (10 * i + 4, day, lat, lon, 1, None)]
        want |= {10 * i: 1, 10 * i + 4: 1, 10 * i + 2: 0, 10 * i + 1: 1}
    got = {r.accident_id: r for r in S.repeat_crash_sites(crashes(spark, rows)).collect()}
    assert {i: got[i].earlier_serious for i in want} == want
    assert got[0].last_earlier == day - dt.timedelta(365) and got[2].last_earlier is None


def test_many_crashes_at_one_spot_are_counted(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=i // 3), 40.5, -73.5, 1, None) for i in range(3000)]
    got = {r.accident_id: r.earlier_serious for r in S.repeat_crash_sites(crashes(spark, rows)).collect()}
    assert got == {i: i // 3 * 3 for i in range(3000)}


def test_significance_needs_a_spread(spark):
    one = [(1, None, 40.5, -73.5, 1, None)]
    assert [tuple(r)[2:] for r in S.hotspot_significance(crashes(spark, one)).collect()] == [(1, 1, None, False)]
    even = [(i, None, 40.5 + i, -73.5, 1, None) for i in range(4)]
    assert {r.z for r in S.hotspot_significance(crashes(spark, even)).collect()} == {None}
    assert S.hotspot_significance(crashes(spark, [])).collect() == []


def test_ties_go_to_the_first_name_and_filled_values_do_not_vote(spark):
    at = lambda i, borough, lat=40.501: (i, None, lat, -73.5, 0, borough)
    rows = [at(1, "west"), at(2, " East "), at(3, None), at(4, " \t"), at(5, None, 41.0), (6, None, 0.0, 0.0, 0, None)]
    got = {r.accident_id: (r.borough, r.source) for r in S.fill_missing_boroughs(crashes(spark, rows)).collect()}
    assert got == {
        1: ("WEST", "stored"),
        2: ("EAST", "stored"),
        3: ("EAST", "cell"),
        4: ("EAST", "cell"),
        5: (None, "none"),
        6: (None, "none"),
    }
