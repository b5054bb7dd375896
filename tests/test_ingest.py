"""Loads into the table store: results against DuckDB, refusals, atomicity."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from incident_analytics.operators.sampling import exact_sample
from incident_analytics.plans import ingest as I
from incident_analytics.plans.crash_export import keep_first_report
from incident_analytics.sources.raw_reports import MissingColumnsError
from incident_analytics.sources.csv_files import read_raw_csv
from incident_analytics.sources.tables import ACCIDENTS_SCHEMA, WEATHER_SCHEMA, read_table
from incident_analytics.streaming import crash_stream
from incident_analytics.session import fresh_folder
from tests.conftest import assert_same_rows, data_root

CASES = [
    (I.ingest_weather_job, I.INGEST_WEATHER_SQL),
    (I.ingest_crashes_job, I.INGEST_CRASHES_SQL),
    (I.check_batch_constraints_job, I.CHECK_BATCH_CONSTRAINTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_full_load_keeps_every_crash(spark, small_dir):
    got = I.load_everything_job(spark, small_dir).collect()[0]
    weather = read_table(spark, small_dir, "weather_days").count()
    stored = read_table(spark, small_dir, "crash_records").count()
    new_days = I.ingest_weather_job(spark, small_dir).count()
    loaded = I.ingest_crashes_job(spark, small_dir).count()
    assert got["weather_rows"] == weather + new_days
    assert got["accident_rows"] == stored + loaded
    assert got["linked_rows"] <= got["accident_rows"]


def test_missing_columns_named_in_one_error(spark, small_dir):
    raw = read_table(spark, small_dir, "crash_reports").drop("borough", "crash_time")
    store = I.store_over(spark, small_dir, "missing")
    with pytest.raises(MissingColumnsError) as err:
        I.ingest_crashes(store, raw, "m1")
    assert "BOROUGH" in str(err.value) and "CRASH_TIME" in str(err.value)


def test_bad_casualty_count_stops_the_load(spark):
    # Made-up export lines for the test; one valid line carries a count that is not a number.
    rows = [
        (1, "100", "01/05/2019", "10:00", "QUEENS", "11434", "40.7", "-73.8", "MAIN ST", None, "1", "0"),
        (2, "101", "01/05/2019", "11:00", "QUEENS", "11434", "40.7", "-73.8", "MAIN ST", None, "two", "0"),
    ]
    cols = (
        "src_order collision_id crash_date crash_time borough zip_code latitude longitude "
        "on_street_name off_street_name number_of_persons_injured number_of_persons_killed"
    ).split()
    raw = spark.createDataFrame(rows, "src_order BIGINT, " + ", ".join(f"{c} STRING" for c in cols[1:]))
    weather = spark.createDataFrame([(1, dt.date(2019, 1, 5))], "weather_id INT, date DATE")
    with pytest.raises(Exception, match="not a whole number"):
        I.prepare_crash_batch(raw, weather).collect()


def test_sample_is_exact_and_repeatable(spark, mid_dir):
    firsts = keep_first_report(read_table(spark, mid_dir, "crash_reports"))
    total = firsts.count()
    draw = lambda n, seed: {r[0] for r in exact_sample(firsts, n, "collision_id", seed).select("collision_id").collect()}
    drawn = draw(total // 3, 0)
    assert len(drawn) == total // 3 and drawn == draw(total // 3, 0)
    assert drawn <= draw(total, 0) and drawn != draw(total // 3, 7)
    assert exact_sample(firsts, total, "collision_id", 0).count() == total


def test_staged_batch_is_invisible_until_committed(spark, small_dir):
    store = I.store_over(spark, small_dir, "stage")
    before = store.read("accidents").count()
    batch = store.read("accidents").limit(5).withColumn("accident_id", F.col("accident_id") + 10**12)
    attempt, rows = store.stage("accidents", batch, "b1")
    assert rows == 5 and store.read("accidents").count() == before
    store.commit("accidents", "b1", attempt, rows)
    assert store.read("accidents").count() == before + 5


def test_new_tables_are_empty_and_existing_ones_stay(spark, small_dir):
    root = fresh_folder(spark, "created")
    store = I.create_tables(spark, root)
    assert store.read("accidents").dtypes == [(f.name, f.dataType.simpleString()) for f in ACCIDENTS_SCHEMA]
    assert store.read("weather").dtypes == [(f.name, f.dataType.simpleString()) for f in WEATHER_SCHEMA]
    assert store.read("accidents").isEmpty() and store.read("weather").isEmpty()
    I.ingest_weather(store, read_table(spark, small_dir, "weather_readings"), "w")
    days = store.read("weather").count()
    assert I.create_tables(spark, root).read("weather").count() == days > 0


def leave_half_written(spark, folder):
    """What a writer leaves that stops before its first file is complete."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/stopped/_temporary/0/part-0.json")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path).close()


# Made-up export lines: quoted commas, leading zeros, a line sent twice, a number too large.
CSV = '''COLLISION_ID,CRASH DATE,CRASH TIME,BOROUGH,ZIP CODE,LATITUDE,LONGITUDE,ON STREET NAME,OFF STREET NAME,NUMBER OF PERSONS INJURED,NUMBER OF PERSONS KILLED
1,01/05/2019,9:00,QUEENS,00123,40.5,-73.5,"MAIN ST, EAST ""OLD""",,3,0
1,01/05/2019,9:00,QUEENS,00123,40.5,-73.5,LATER ST,,0,0
2,01/05/2019,10:00,,,1e999,-73.5,,,0,0
3,01/05/2019,11:00,,,4.05e1,-73.5,,"7 SIDE ST",0,1
'''


def test_csv_export_loads_by_batch_and_stream(spark, tmp_path):
    (tmp_path / "crashes.csv").write_text(CSV)
    raw = read_raw_csv(spark, str(tmp_path / "crashes.csv"))
    assert dict(raw.dtypes)["src_order"] == "bigint"
    assert [r.COLLISION_ID for r in raw.orderBy("src_order").collect()] == ["1", "1", "2", "3"]
    feed = spark.createDataFrame([(1, "2019-01-05", "1e999")], "src_order long, datetime string, tmax string")
    want = [
        (1, "00123", 'MAIN ST, EAST "OLD"', 1),
        (3, None, "7 SIDE ST", 1),
    ]
    for load in (
        lambda store: I.ingest_crashes(store, raw, "c"),
        lambda store: crash_stream.process_micro_batch(store, raw, 0),
    ):
        store = I.create_tables(spark, fresh_folder(spark, "csv"))
        crash_stream.create_stream_tables(store)
        I.ingest_weather(store, feed, "w")
        assert store.read("weather").head().temp_max is None
        load(store)
        rows = store.read("accidents").orderBy("accident_id")
        assert [tuple(r) for r in rows.select("accident_id", "zip_code", "street_name", "severity").collect()] == want
