"""The stored severity model and its yearly test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from incident_analytics.operators.features import feature_table
from incident_analytics.plans import models as M
from incident_analytics.plans import scoring as S
from incident_analytics.session import fresh_folder
from incident_analytics.sources.tables import read_table


def test_stored_model_equals_the_fitted_one(spark, mid_dir):
    """The same rows through the stored pipeline and through the training code."""
    accidents = read_table(spark, mid_dir, "crash_records")
    folder = fresh_folder(spark, "model")
    assert S.train_and_store(accidents, folder)
    rows = feature_table(accidents)
    got = {r.accident_id: r.probability for r in S.score_crashes(PipelineModel.load(folder), rows).collect()}

    prepared = M.prepare(rows.withColumn("split", F.lit("train")))
    model = M.fit_logistic(prepared)
    tested = M.PreparedRows(prepared.rows.withColumn("split", F.lit("test")), prepared.names)
    want = {r.accident_id: r.probability for r in M.score(model, tested).collect()}
    assert got.keys() == want.keys()
    assert [got[i] for i in want] == pytest.approx(list(want.values()), abs=1e-6)

    new = rows.limit(3).withColumns({"borough": F.lit("NEW"), "zip_code": F.lit("NEW")})
    assert all(0 < r.probability < 1 for r in S.score_crashes(PipelineModel.load(folder), new).collect())


def test_too_few_rows_give_no_model_and_no_scores(spark, small_dir):
    accidents = read_table(spark, small_dir, "crash_records")
    found = S.score_new_crashes(accidents, accidents, fresh_folder(spark, "model"))
    assert found.columns == ["accident_id", "severity", "probability", "predicted"]
    assert found.collect() == []


def test_metrics_against_all_pairs(spark):
    random = np.random.default_rng(4)
    rows = [
        (2000 + i % 4, float(p), int(p > 0.5), int(random.random() < p) if i % 4 else 0)
        for i, p in enumerate(random.integers(0, 10, 400) / 9)
    ]
    table = spark.createDataFrame(rows, "year INT, probability DOUBLE, predicted INT, severity INT")
    found = {r.year: r for r in S.yearly_metrics(table).collect()}
    assert found[2000].auc is None and found[2000].recall == 0
    for year in (2001, 2002, 2003):
        own = [r for r in rows if r[0] == year]
        serious, minor = ([p for _, p, _, s in own if s == k] for k in (1, 0))
        auc = np.mean([(a > b) + (a == b) / 2 for a in serious for b in minor])
        hits = sum(called and s for _, _, called, s in own)
        assert found[year].auc == pytest.approx(auc)
        assert found[year].precision == pytest.approx(hits / sum(r[2] for r in own))
        assert found[year].recall == pytest.approx(hits / len(serious))


def test_later_years_change_no_earlier_row(spark, mid_dir):
    accidents = read_table(spark, mid_dir, "crash_records")
    full = sorted(map(tuple, S.yearly_backtest(accidents, 4000).collect()))
    early = sorted(map(tuple, S.yearly_backtest(accidents.where("crash_date < '2020-01-01'"), 4000).collect()))
    assert [r[0] for r in full] == [2017, 2018, 2019, 2020, 2021]
    assert any(r[4] for r in early) and not full[0][4] and full[0][5:] == (None,) * 3
    for a, b in zip(early, full):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], abs=1e-6)
