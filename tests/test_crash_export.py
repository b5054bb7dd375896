"""Raw crash export and weather feed jobs against DuckDB statements."""

from __future__ import annotations

import os

import pytest

from incident_analytics.plans import crash_export as C
from incident_analytics.plans import weather as W
from incident_analytics.plans.corrections import latest_reports
from incident_analytics.plans.recovery import unplaced_crashes
from incident_analytics.sources.tables import CRASH_RECORDS, CRASH_REPORTS, WEATHER_DAYS, read_table
from tests.conftest import assert_same_rows, data_root

CASES = [
    (C.read_crash_reports_job, C.READ_CRASH_REPORTS_SQL),
    (C.validate_crash_reports_job, C.VALIDATE_CRASH_REPORTS_SQL),
    (C.quarantine_bad_reports_job, C.QUARANTINE_BAD_REPORTS_SQL),
    (C.parse_crash_dates_job, C.PARSE_CRASH_DATES_SQL),
    (C.combine_date_time_job, C.COMBINE_DATE_TIME_SQL),
    (C.coerce_coordinates_job, C.COERCE_COORDINATES_SQL),
    (C.casualty_counts_job, C.CASUALTY_COUNTS_SQL),
    (C.label_severity_job, C.LABEL_SEVERITY_SQL),
    (C.resolve_street_job, C.RESOLVE_STREET_SQL),
    (C.filter_crash_years_job, C.FILTER_CRASH_YEARS_SQL),
    (C.keep_first_report_job, C.KEEP_FIRST_REPORT_SQL),
    (C.link_weather_job, C.LINK_WEATHER_SQL),
    (C.crashes_without_weather_job, C.CRASHES_WITHOUT_WEATHER_SQL),
    (C.duplicate_collision_report_job, C.DUPLICATE_COLLISION_REPORT_SQL),
    (C.late_reports_job, C.LATE_REPORTS_SQL),
    (C.report_quality_summary_job, C.REPORT_QUALITY_SUMMARY_SQL),
    (W.parse_weather_readings_job, W.PARSE_WEATHER_READINGS_SQL),
    (W.keep_first_reading_job, W.KEEP_FIRST_READING_SQL),
    (W.assign_weather_ids_job, W.ASSIGN_WEATHER_IDS_SQL),
    (W.weather_quality_summary_job, W.WEATHER_QUALITY_SUMMARY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_each_line_is_typed_once(spark, small_dir, capsys):
    raw, crashes, days = (read_table(spark, small_dir, t) for t in (CRASH_REPORTS, CRASH_RECORDS, WEATHER_DAYS))
    for rows in (C.first_valid_crashes(raw), latest_reports(raw, days), unplaced_crashes(raw, crashes)):
        rows.explain()
        assert capsys.readouterr().out.count("gettimestamp(") == 1
