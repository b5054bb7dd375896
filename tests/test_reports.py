"""Stored-table reports against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from incident_analytics.plans import reports as R
from tests.conftest import assert_same_rows

CASES = [
    (R.borough_hour_hotspots_job, R.BOROUGH_HOUR_HOTSPOTS_SQL),
    (R.borough_severity_job, R.BOROUGH_SEVERITY_SQL),
    (R.weekday_severity_job, R.WEEKDAY_SEVERITY_SQL),
    (R.zip_hotspots_job, R.ZIP_HOTSPOTS_SQL),
    (R.monthly_trend_job, R.MONTHLY_TREND_SQL),
    (R.chart_input_job, R.CHART_INPUT_SQL),
    (R.hourly_counts_job, R.HOURLY_COUNTS_SQL),
    (R.borough_serious_rate_job, R.BOROUGH_SERIOUS_RATE_SQL),
    (R.load_audit_job, R.LOAD_AUDIT_SQL),
    (R.find_orphans_job, R.FIND_ORPHANS_SQL),
    (R.audit_stored_constraints_job, R.AUDIT_STORED_CONSTRAINTS_SQL),
    (R.grid_cell_hotspots_job, R.GRID_CELL_HOTSPOTS_SQL),
    (R.street_hotspots_job, R.STREET_HOTSPOTS_SQL),
    (R.zip_top_per_borough_job, R.ZIP_TOP_PER_BOROUGH_SQL),
    (R.zip_month_hotspots_job, R.ZIP_MONTH_HOTSPOTS_SQL),
    (R.rolling_serious_7d_job, R.ROLLING_SERIOUS_7D_SQL),
    (R.monthly_yoy_job, R.MONTHLY_YOY_SQL),
    (R.hour_weekday_matrix_job, R.HOUR_WEEKDAY_MATRIX_SQL),
    (R.casualty_totals_by_borough_year_job, R.CASUALTY_TOTALS_BY_BOROUGH_YEAR_SQL),
    (R.weekend_severity_job, R.WEEKEND_SEVERITY_SQL),
    (R.zero_coordinate_crashes_job, R.ZERO_COORDINATE_CRASHES_SQL),
    (R.zip_borough_conflicts_job, R.ZIP_BOROUGH_CONFLICTS_SQL),
    (R.severity_by_weather_job, R.SEVERITY_BY_WEATHER_SQL),
    (R.severity_by_precipitation_job, R.SEVERITY_BY_PRECIPITATION_SQL),
    (R.daily_crash_weather_job, R.DAILY_CRASH_WEATHER_SQL),
    (R.borough_month_trend_job, R.BOROUGH_MONTH_TREND_SQL),
    (R.weather_lag_severity_job, R.WEATHER_LAG_SEVERITY_SQL),
    (R.injury_rate_by_road_class_job, R.INJURY_RATE_BY_ROAD_CLASS_SQL),
]

# Reports whose rows come in a fixed order.
ORDERED = {
    R.borough_hour_hotspots_job,
    R.borough_severity_job,
    R.weekday_severity_job,
    R.monthly_trend_job,
    R.hourly_counts_job,
    R.borough_serious_rate_job,
    R.severity_by_weather_job,
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql, ordered=job in ORDERED)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, job, sql):
    from tests.conftest import data_root
    import os

    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), odd, sql)
