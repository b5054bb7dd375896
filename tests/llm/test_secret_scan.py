import random

from pyspark.sql import functions as F

from incident_analytics.llm.secret_scan import (
    find_candidates,
    label_by_rules,
    score_candidates,
    secret_scan_job,
)
from tests.conftest import sf_dir

# All keys and part numbers are made up for the tests.
PICK = random.Random(2)


def key():
    return "K3" + "".join(PICK.choice("ABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(18))


def documents(spark):
    rows = [(i, f"Our secret is {key()} today", "a") for i in range(0, 200, 2)]
    rows += [(i, f"order part-number-{i:04}-small now", "b") for i in range(1, 200, 2)]
    rows += [(500, None, None), (501, "", "a"), (502, "plain " * 30_000, "a"), (None, f"größe {key()}", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, path string")


def test_finds_all_candidates_and_their_places(spark):
    docs = documents(spark)
    found = find_candidates(docs).collect()
    assert len(found) == 201
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        assert texts[r.doc_id].encode()[r.start :].decode().startswith(r.candidate)
    assert find_candidates(docs.limit(0)).count() == 0


def test_a_value_right_after_its_name_is_a_candidate(spark):
    docs = spark.createDataFrame([(1, "so password=d1077b7473d1 it is", "a")], "doc_id long, text string, path string")
    (row,) = find_candidates(docs).collect()
    assert (row.candidate, row.before, row.start) == ("d1077b7473d1", "password", 12)


def test_any_value_after_its_name_is_a_candidate(spark):
    # All of these passwords and keys are made up for the test.
    values = {
        'password = "hunter2x9"': "hunter2x9",
        "password: correct-horse-battery,": "correct-horse-battery",
        'password = "P@ssw0rd!2024"': "P@ssw0rd!2024",
        '{"api_key": "QWERTZUIOPASDFGH"}': "QWERTZUIOPASDFGH",
        "DB_PASSWORD='drei große Bären'": "drei große Bären",
        "the password is x": "x",
        "login me password hunter2": "hunter2",
        "Secret key: abc": "abc",
    }
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(values)], "doc_id long, text string, path string")
    found = {(r.doc_id, r.candidate) for r in find_candidates(docs).collect()}
    assert found >= set(enumerate(values.values()))


def test_tells_secrets_from_other_candidates(spark):
    found = find_candidates(documents(spark))
    labels = found.where("doc_id < 120").select("doc_id", "start", (F.col("doc_id") % 2 == 0).alias("secret"))
    rows = score_candidates(found, labels).where("doc_id >= 120").collect()
    assert len(rows) == 80
    assert all((r.score > 0.5) == (r.doc_id % 2 == 0) for r in rows)
    assert {r.score for r in score_candidates(found, labels.limit(0)).collect()} == {0.0}
    assert {r.score for r in score_candidates(found, labels.where("secret")).collect()} == {1.0}


def test_rules_and_scores_agree_on_values_after_names(spark):
    """All passwords and keys are made up for the test."""
    word = lambda: "".join(PICK.choice("abcdefghkmnopqrstuvw") for _ in range(7))
    secret = ["secret: {}", "passwd={}", 'api_key = "{}"', "pwd: {}", "the token {} works"]
    prose = ["the key {} of it", "a secret {} was told", "one token {} more", "see part {} now"]
    rows = []
    for i in range(900):
        kind = i % 9
        value = key() if kind in (4, 8) else word()
        rows.append((i, (secret + prose)[kind].format(value), "a"))
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, path string")
    found = find_candidates(docs.selectExpr("*", "1 AS score", "'x' AS candidate"))
    found = found.withColumn("labelled", label_by_rules(found))
    labels = found.where("doc_id < 600").select("doc_id", "start", F.col("labelled").alias("secret"))
    scored = score_candidates(found, labels).collect()
    assert len({r.doc_id for r in scored}) == 900 and len(scored) > 900
    assert all(r.labelled == (r.doc_id % 9 < 5) for r in scored)
    tested = [r for r in scored if r.doc_id >= 600]
    assert sum((r.score >= 0.5) == r.labelled for r in tested) / len(tested) > 0.95


def test_held_out_candidates_of_stored_documents(spark):
    rows = [r for r in secret_scan_job(spark, sf_dir("0.1")).collect() if r.held_out]
    assert any(r.labelled for r in rows)
    assert sum(r.secret == r.labelled for r in rows) / len(rows) > 0.9
