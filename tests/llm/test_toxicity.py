import zlib

from incident_analytics.llm.toxicity import drop_toxic, toxicity, toxicity_job, train


def made_up(spark, n=400):
    """Plain sentences; every fourth holds the made-up insult 'grumblefoot'."""
    rows = [
        (i, f"word{i % 7} stands near word{i % 11} " + ("you GRUMBLEFOOT go" if i % 4 == 0 else "we go"))
        for i in range(n)
    ]
    return (
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(n)], "doc_id long, toxic int"),
    )


def test_learns_the_words_that_mark_toxic_texts(spark):
    docs, labels = made_up(spark)
    score = toxicity(spark, train(docs, labels))
    texts = [("a grumblefoot here",), ("a plain text here",), (None,), ("",), ("grumblefoot " * 50_000,)]
    got = [r[0] for r in spark.createDataFrame(texts, "text string").select(score("text")).collect()]
    assert got[0] > 0.5 and got[4] > 0.5
    assert max(got[1:4]) < 0.5 and got[2] == got[3]


def test_dropping_keeps_clean_rows_and_their_columns(spark):
    docs, labels = made_up(spark)
    docs = docs.selectExpr("*", "7 AS toxicity", "'x' AS toxic")
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id % 4 for r in kept.collect()} == {1, 2, 3}


def test_without_toxic_examples_nothing_is_toxic(spark):
    docs, labels = made_up(spark, 20)
    assert drop_toxic(docs, labels.limit(0)).count() == 20
    assert drop_toxic(docs, labels.selectExpr("doc_id", "null AS toxic")).count() == 20
    assert drop_toxic(docs, labels.selectExpr("doc_id", "0 AS toxic")).count() == 20
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_held_out_accuracy(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = toxicity_job(spark, mid_dir).join(labels, "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    tested = [r for r in rows if r.held_out and r.toxic is not None]
    right = sum(r.predicted == r.toxic for r in tested) / len(tested)
    assert right > 1 - sum(r.toxic for r in tested) / len(tested)
