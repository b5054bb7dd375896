"""Risks by cause, drift between exports, the combined load, and sampled exports."""

from __future__ import annotations

import pytest

from incident_analytics.operators.features import feature_table
from incident_analytics.plans import crash_export, hotspots
from incident_analytics.plans import export_risks as E
from incident_analytics.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root

JOBS = [
    (E.crash_cause_risks_job, E.CRASH_CAUSE_RISKS_SQL),
    (E.export_drift_job, E.EXPORT_DRIFT_SQL),
    (hotspots.load_and_report_job, hotspots.LOAD_AND_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    path = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def test_drift_of_equal_swapped_and_empty_sides(spark, small_dir):
    rows = feature_table(read_table(spark, small_dir, "crash_records"))
    assert {(r.shift, r.unseen or 0) for r in E.feature_drift(rows, rows).collect()} == {(0.0, 0)}
    early, late = rows.where("month < 4"), rows.where("month > 3")
    one, two = ({r.feature: r for r in E.feature_drift(*s).collect()} for s in ((early, late), (late, early)))
    assert {f: r.shift for f, r in one.items()} == {f: r.shift for f, r in two.items()}
    assert one["month"].shift == 1 and one["month"].unseen == late.count()
    nothing = E.feature_drift(rows, rows.limit(0)).collect()
    assert len(nothing) == 9 and {r.shift for r in nothing} == {None}


def test_a_sample_has_the_wanted_size_and_repeats(spark, small_dir):
    raw = read_table(spark, small_dir, "crash_reports")
    firsts = set(map(tuple, crash_export.sample_crashes(raw).collect()))
    assert firsts == {(r.collision_id, r.src_order) for r in crash_export.keep_first_report(raw).collect()}
    some = [set(map(tuple, crash_export.sample_crashes(raw, 100, seed).collect())) for seed in (1, 1, 2)]
    assert some[0] == some[1] != some[2] and len(some[0]) == 100 and some[0] < firsts
