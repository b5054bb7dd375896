"""Model feature jobs against DuckDB; fits checked by their optimality and
metric arithmetic checked on rule-based predictions."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from incident_analytics.operators import features as FT
from incident_analytics.operators.features import NUMERIC_FEATURES
from incident_analytics.plans import models as M
from incident_analytics.sources.tables import read_table
from tests.conftest import assert_same_rows, data_root, duckdb_rows

CASES = [
    (M.model_input_job, M.MODEL_INPUT_SQL),
    (M.time_features_job, M.TIME_FEATURES_SQL),
    (M.feature_table_job, M.FEATURE_TABLE_SQL),
    (M.check_training_size_job, M.CHECK_TRAINING_SIZE_SQL),
    (M.chronological_split_job, M.CHRONOLOGICAL_SPLIT_SQL),
    (M.standardize_job, M.STANDARDIZE_SQL),
    (M.one_hot_categories_job, M.ONE_HOT_CATEGORIES_SQL),
    (M.balanced_weights_job, M.BALANCED_WEIGHTS_SQL),
    (M.majority_baseline_metrics_job, M.MAJORITY_BASELINE_METRICS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), odd, sql)


def test_training_rows_precede_test_rows(spark, mid_dir):
    rows = M.model_rows(spark, mid_dir)
    agg = rows.groupBy("split").agg(
        F.min("crash_datetime").alias("lo"), F.max("crash_datetime").alias("hi"), F.count("*").alias("n")
    )
    got = {r["split"]: r for r in agg.collect()}
    assert got["train"]["hi"] <= got["test"]["lo"]
    n = got["train"]["n"] + got["test"]["n"]
    assert got["train"]["n"] == int(0.8 * n)


def test_all_partitions_have_training_and_test_rows(spark, mid_dir):
    rows = M.model_rows(spark, mid_dir).withColumn("part", F.spark_partition_id())
    sizes = {s: [r["count"] for r in rows.where(F.col("split") == s).groupBy("part").count().collect()] for s in ("train", "test")}
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for counts in sizes.values():
        assert len(counts) == partitions and max(counts) < 2 * sum(counts) / partitions


def test_vectors_against_brute_force(spark, small_dir):
    rows = M.model_rows(spark, small_dir).collect()
    train = [r for r in rows if r["split"] == "train"]
    stats = {c: (np.mean([r[c] for r in train]), np.std([r[c] for r in train]) or 1) for c in NUMERIC_FEATURES}
    seen = {c: sorted({r[c] for r in train}) for c in ("borough", "zip_code")}
    got = {r["accident_id"]: r for r in M.assemble_features_job(spark, small_dir).collect()}
    assert len(got) == len(rows)
    for r in rows:
        numbers = [(r[c] - m) / s for c, (m, s) in stats.items()]
        flags = [float(r[c] == value) for c, values in seen.items() for value in values]
        assert got[r["accident_id"]]["features"] == pytest.approx(numbers + flags)
        assert got[r["accident_id"]]["severity"] == r["severity"]


def test_comparison_of_known_predictions(spark):
    schema = "severity INT, predicted INT"
    # 1 of 3 serious calls right, 1 of 2 serious crashes found; and a model that calls none serious.
    some = spark.createDataFrame([(1, 1), (0, 1), (0, 1), (1, 0), (0, 0)], schema)
    none = spark.createDataFrame([(1, 0), (0, 0)], schema)
    got = [tuple(r) for r in M.compare_models(some, none).collect()]
    assert got == [("logistic", 0.333, 0.5), ("forest", 0.0, 0.0)]


def test_forest_scores_every_test_row(spark, small_dir):
    prepared = M.prepare(M.model_rows(spark, small_dir))
    forest = M.fit_forest(prepared, num_trees=5, max_depth=4, max_training_rows=500)
    scored = M.score(forest, prepared).collect()
    test = prepared.rows.where("split = 'test'").select("accident_id").collect()
    assert sorted(r["accident_id"] for r in scored) == sorted(r["accident_id"] for r in test)
    assert all(0 <= r["probability"] <= 1 and r["predicted"] == (r["probability"] > 0.5) for r in scored)


def test_forest_rows_are_dealt_evenly_to_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_FOREST_PARTITION", 100)
    fitted = []

    class Recorded(M.RandomForestClassifier):
        def fit(self, rows):
            fitted.append(rows.groupBy(F.spark_partition_id()).count().collect())

    monkeypatch.setattr(M, "RandomForestClassifier", Recorded)
    prepared = M.prepare(M.model_rows(spark, small_dir))
    M.fit_forest(prepared, num_trees=2)
    sizes = [r["count"] for r in fitted[0]]
    assert sum(sizes) == prepared.rows.where("split = 'train'").count()
    assert len(sizes) == -(-sum(sizes) // 100) and max(sizes) <= 120


def test_forest_partitions_follow_the_cores():
    assert M.forest_partitions(680_000, cores=12) == 12
    assert M.forest_partitions(1_000_000, cores=4) == 10
    assert M.forest_partitions(25_000, cores=12) == 3
    assert M.forest_partitions(0, cores=12) == 1


def test_experiment_reports_both_models(spark, small_dir, capsys):
    crashes = read_table(spark, small_dir, "crash_records")
    got = M.severity_experiment(crashes, minimum_rows=10, num_trees=5, max_depth=4).collect()
    printed = capsys.readouterr().out
    assert "logistic: [(0, 0, " in printed and "forest: [(0, 0, " in printed
    test = [r["severity"] for r in M.model_rows(spark, small_dir).where("split = 'test'").collect()]
    support = {"0": test.count(0), "1": test.count(1)}
    labels = ["0", "1", "macro avg", "weighted avg", "accuracy"]
    expected = {(m, label): support.get(label, len(test)) for m in ("logistic", "forest") for label in labels}
    assert {(r["model"], r["label"]): r["support"] for r in got} == expected
    assert len(got) == len(expected)


def test_experiment_is_skipped_below_the_minimum(spark, small_dir, capsys):
    crashes = read_table(spark, small_dir, "crash_records").limit(50)
    assert M.severity_experiment(crashes).count() == 0
    assert "Training skipped" in capsys.readouterr().out


def test_logistic_fit_is_optimal(spark, mid_dir):
    """The gradient of sum w_i loss_i + |w|^2 / 2 vanishes at the fitted point."""
    prepared = M.prepare(M.model_rows(spark, mid_dir))
    model = M.fit_logistic(prepared)
    train = prepared.rows.where(F.col("split") == "train").select("features", "label", "weight")
    data = train.collect()
    X = np.array([r["features"].toArray() for r in data])
    y = np.array([r["label"] for r in data])
    w = np.array([r["weight"] for r in data])
    coef = model.coefficients.toArray()
    b = model.intercept
    p = 1 / (1 + np.exp(-(X @ coef + b)))
    grad_w = X.T @ (w * (p - y)) + coef
    grad_b = np.sum(w * (p - y))
    scale = np.sum(w)
    assert np.max(np.abs(grad_w)) / scale < 1e-4
    assert abs(grad_b) / scale < 1e-4


def test_threshold_curve_against_brute_force(spark):
    # Made-up scores: ties exactly at thresholds, the extremes 0 and 1, and
    # thresholds above every score.
    rows = [
        (1, 0.5), (0, 0.5), (1, 0.05), (0, 0.95), (1, 1.0), (0, 0.0),
        (1, 0.3), (0, 0.30000000000000004), (0, 0.7), (1, 0.1), (0, 0.1),
    ]
    scored = spark.createDataFrame(rows, "severity INT, probability DOUBLE")
    got = [tuple(r) for r in M.threshold_curve(scored).collect()]
    positives = sum(1 for y, _ in rows if y == 1)
    expected = []
    for t in M.CURVE_THRESHOLDS:
        called = [y for y, p in rows if p > t]
        hits = sum(called)
        expected.append(
            (
                t,
                len(called),
                hits,
                positives,
                hits / len(called) if called else 0.0,
                hits / positives if positives else 0.0,
            )
        )
    assert got == expected


def test_threshold_curve_without_serious_rows(spark):
    scored = spark.createDataFrame([(0, 0.9), (0, 0.2)], "severity INT, probability DOUBLE")
    got = M.threshold_curve(scored).collect()
    assert len(got) == len(M.CURVE_THRESHOLDS)
    assert all(r["recall"] == 0.0 and r["true_positives"] == 0 for r in got)
    assert got[0]["predicted_serious"] == 2 and got[0]["precision"] == 0.0


def test_forest_importances_name_every_slot(spark, small_dir):
    prepared = M.prepare(M.model_rows(spark, small_dir))
    model = M.fit_forest(prepared, num_trees=10, max_depth=5)
    got = M.feature_importances(model, prepared.names, spark).collect()
    assert sorted(r["position"] for r in got) == list(range(len(prepared.names)))
    assert all(prepared.names[r["position"]] == r["feature"] for r in got)
    assert abs(sum(r["importance"] for r in got) - 1.0) < 1e-9
    values = [r["importance"] for r in got]
    assert values == sorted(values, reverse=True)


def test_calibration_against_brute_force(spark):
    # Made-up scores: band edges, the extremes 0 and 1, and an empty band.
    rows = [(1, 0.0), (0, 0.1), (1, 0.1), (0, 0.19), (1, 0.5), (0, 0.55), (1, 1.0), (0, 0.95)]
    scored = spark.createDataFrame(rows, "severity INT, probability DOUBLE")
    got = [tuple(r) for r in M.calibration(scored).collect()]
    bands = {}
    for y, p in rows:
        bands.setdefault(min(int(p * 10), 9), []).append((y, p))
    expected = []
    for b in sorted(bands):
        members = bands[b]
        expected.append(
            (
                b,
                b / 10.0,
                (b + 1) / 10.0,
                len(members),
                sum(p for _, p in members) / len(members),
                sum(y for y, _ in members) / len(members),
            )
        )
    assert [g[:4] for g in got] == [e[:4] for e in expected]
    for g, e in zip(got, expected):
        assert abs(g[4] - e[4]) < 1e-12 and abs(g[5] - e[5]) < 1e-12


def test_weather_experiment_counts_the_same_test_rows_for_all_models(spark, mid_dir):
    accidents, weather = (read_table(spark, mid_dir, t) for t in ("crash_records", "weather_days"))
    found = M.weather_model_experiment(accidents, weather, num_trees=3, max_depth=4)
    rows = [tuple(r) for r in found.collect()]
    _, expected = duckdb_rows(mid_dir, M.WEATHER_EXPERIMENT_ROWS_SQL)
    assert sorted((*r[:4], r[5]) for r in rows) == sorted(expected)
    for features, model, actual, _, _, total in rows:
        assert sum(r[4] for r in rows if r[:3] == (features, model, actual)) == total
    assert M.weather_model_experiment(accidents.limit(100), weather).collect() == []


def test_weather_of_crashes_without_a_stored_day(spark, small_dir):
    """Made-up links: one day with measures, one without, one that is not stored."""
    weather = spark.createDataFrame(
        [(1, 50.0, 30.0, 0.1, "Rain"), (2, None, None, None, "Clear")],
        "weather_id INT, temp_max DOUBLE, temp_min DOUBLE, precipitation DOUBLE, weather_description STRING",
    )
    rows = FT.feature_table(read_table(spark, small_dir, "crash_records").limit(300), "weather_id")
    rows = rows.withColumn("weather_id", (F.col("accident_id") % 3).cast("int"))
    joined = M.with_day_weather(rows, weather).withColumn("split", F.lit("train"))
    prepared = M.prepare(joined, M.WEATHER_MEASURES, M.WEATHER_CATEGORIES)
    at = {n: i for i, n in enumerate(prepared.names)}
    assert prepared.rows.count() == 300
    names = {0: "Unknown", 1: "Rain", 2: "Clear"}
    for r in prepared.rows.collect():
        # One training value only, so it is its own mean; missing ones count as the mean.
        assert r.features[at["temp_max_z"]] == 0
        assert [r.features[at[f"weather_description={n}"]] for n in names.values()] == [
            float(k == r.weather_id) for k in names
        ]
