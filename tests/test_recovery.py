"""Recovered crashes without coordinates, and repairs of stored crashes."""

from __future__ import annotations

import datetime as dt
from statistics import median

import pytest

from incident_analytics.operators.ordering import with_running_sum_before
from incident_analytics.operators.validate import typed_lines
from incident_analytics.plans import recovery as R
from incident_analytics.plans.ingest import ACCIDENTS, create_tables
from incident_analytics.session import fresh_folder
from incident_analytics.sources.raw_reports import REQUIRED_COLUMNS
from incident_analytics.sources.tables import ACCIDENTS_SCHEMA, WEATHER_SCHEMA
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (R.recover_unplaced_crashes_job, R.RECOVER_UNPLACED_CRASHES_SQL),
        (R.repair_stored_crashes_job, R.REPAIR_STORED_CRASHES_SQL),
    ],
    ids=["recover", "repair"],
)
def test_job_matches_sql(spark, folder, job, sql):
    path = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, path), path, sql)


def test_only_lines_of_crashes_not_stored_are_typed(spark, monkeypatch):
    """Made-up lines: 1 is stored, 2 has no coordinates, 3 has them on its second line."""
    names = "src_order BIGINT, " + ", ".join(f"{c.lower()} STRING" for c in REQUIRED_COLUMNS)
    line = lambda n, i, place: (n, i, "01/02/2020", "8:00", "B", "1", place, place, "S", None, "0", "0")
    lines = [line(1, "1", None), line(2, "2", None), line(3, "3", None), line(4, "3", "5.0"), line(5, "02", None)]
    typed = []
    monkeypatch.setattr(R, "typed_lines", lambda rows: typed.append(rows.count()) or typed_lines(rows))
    stored = spark.createDataFrame([(1,), (9,)], "accident_id BIGINT")
    found = R.unplaced_crashes(spark.createDataFrame(lines, names), stored).collect()
    assert [r.accident_id for r in found] == [2]
    assert typed == [4]


def test_median_places_against_python(spark):
    """Made-up crashes: odd and even groups, equal values, and places that do not count."""
    rows = [("1", " Main St ", float(i % 7), float(i)) for i in range(1, 11)]
    rows += [("1", "MAIN ST", 50.0, -1.0), ("1", "Unknown", 3.0, 3.0), ("1", " ", 4.0, 4.0), ("1", "X", 0.0, 0.0)]
    rows += [("2", None, 1.0, 2.0), ("3", "Main St", 9.0, 9.0)]
    table = spark.createDataFrame(rows, "zip_code STRING, street_name STRING, latitude DOUBLE, longitude DOUBLE")
    zips = spark.createDataFrame([("1",), ("2",), ("2",), ("4",)], "zip_code STRING")
    got = {(r.zip_code, r.street): (r.latitude, r.longitude) for r in R.median_places(table, zips).collect()}
    middle = lambda part: (median(r[2] for r in part), median(r[3] for r in part))
    assert got == {("1", None): middle(rows[:13]), ("1", "MAIN ST"): middle(rows[:11]), ("2", None): (1.0, 2.0)}


def test_lines_with_coordinates_are_looked_up_without_their_texts(spark, monkeypatch):
    """Made-up lines; places that are written unusually, or not as numbers, keep their texts."""
    names = "src_order BIGINT, " + ", ".join(f"{c.lower()} STRING" for c in REQUIRED_COLUMNS)
    places = {1: ("40.7", "-73.9"), 2: ("40.7", None), 3: ("4e1", "7"), 4: ("x", "-73.9"), 5: ("40.7,-73.9", "")}
    lines = [(n, str(n), "01/02/2020", "8:00", "B", "1", *place, "S", None, "0", "0") for n, place in places.items()]
    texts = {}

    def kept(rows):
        texts.update({r.COLLISION_ID: r.BOROUGH for r in rows.collect()})
        return typed_lines(rows)

    monkeypatch.setattr(R, "typed_lines", kept)
    stored = spark.createDataFrame([(None,), (9,)], "accident_id BIGINT")
    found = R.unplaced_crashes(spark.createDataFrame(lines, names), stored).collect()
    assert {(r.accident_id, r.borough, r.zip_code, r.on_street_name) for r in found} == {
        (n, "B", "1", "S") for n in (2, 4, 5)
    }
    assert texts == {1: "0", 2: "B", 3: "B", 4: "B", 5: "B"}


def test_only_crashes_near_the_median_are_ranked(spark, monkeypatch):
    """Made-up crashes along a line, and a ZIP code with missing and unreadable coordinates."""
    rows = [("1", f"S{i % 5}", 40 + i * 0.0003, -73 - i * 0.0002) for i in range(1000)]
    odd = [("2", None, float("nan"), 1.0), ("2", None, 2.0, None), ("2", None, 3.0, 2.0), ("2", None, None, None)]
    table = spark.createDataFrame(rows + odd, "zip_code STRING, street_name STRING, latitude DOUBLE, longitude DOUBLE")
    wanted = spark.createDataFrame([("1", "S3"), ("1", None), ("2", "S1")], "zip_code STRING, street STRING")
    ranked = []

    def counted(counts, *rest):
        ranked.append(counts.count())
        return with_running_sum_before(counts, *rest)

    monkeypatch.setattr(R, "with_running_sum_before", counted)
    got = {(r.zip_code, r.street): (r.latitude, r.longitude) for r in R.median_places(table, wanted, wanted).collect()}
    middle = lambda part: (median(r[2] for r in part), median(r[3] for r in part))
    assert got == {("1", None): middle(rows), ("1", "S3"): middle(rows[3::5]), ("2", None): (3.0, 1.5)}
    assert sum(ranked) < 40


def test_a_repair_changes_only_what_is_wrong(spark):
    """Made-up crashes with a wrong date, label or link each."""
    day, later = dt.date(2020, 1, 1), dt.date(2020, 1, 2)
    weather = [(i, d, "Clear", None, "rain", None, None) for i, d in ((7, day), (5, day), (9, later))]

    def crash(i, date=day, injuries=0, severity=0, link=7, time=dt.datetime(2020, 1, 1, 8)):
        return (i, time, date, "B", None, 1.0, 2.0, "S", "ON_STREET", injuries, 0, severity, link)

    stored = [
        crash(1),
        crash(2, date=later),
        crash(3, injuries=3),
        crash(4, severity=None),
        crash(5, link=9),
        crash(6, link=None),
        crash(7, date=dt.date(2021, 5, 5), link=7, time=dt.datetime(2021, 5, 5)),
        crash(1),
    ]
    bases = []
    for rows, schema in ((weather, WEATHER_SCHEMA), (stored, ACCIDENTS_SCHEMA)):
        bases.append(fresh_folder(spark, "base"))
        spark.createDataFrame(rows, schema).write.parquet(bases[-1])
    store = create_tables(spark, fresh_folder(spark, "repair"), *bases)
    found = {r.accident_id: tuple(r)[1:4] for r in R.repair_stored_crashes(store).collect()}
    assert found == {
        2: (day, 0, 7),
        3: (day, 1, 7),
        4: (day, 0, 7),
        5: (day, 0, 5),
        6: (day, 0, 5),
        7: (dt.date(2021, 5, 5), 0, None),
    }
    after = sorted(map(tuple, store.read(ACCIDENTS).collect()), key=str)
    repaired = [(r[0], r[1], found.get(r[0], r[2:3])[0], *r[3:11], *found.get(r[0], (0, r[11], r[12]))[1:]) for r in stored]
    assert after == sorted(repaired, key=str)
    assert R.repair_stored_crashes(store).count() == 0
