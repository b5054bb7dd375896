from incident_analytics.llm.quality import quality_job, score_quality
from tests.conftest import sf_dir


def test_sparse_sites_are_drawn_to_their_host(spark):
    # Host a is good but for its path x; host b has one good label only.
    docs = [(i, "some text", "a", "x" if i % 10 == 0 else "y") for i in range(400)]
    docs += [(400, "some text", "b", "z"), (401, "some text", None, None), (402, None, "a", "new"), (403, "", "c", "x")]
    labels = [(i, int(i % 10 != 0)) for i in range(400)] + [(400, 1), (1, None), (None, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    site = {r.doc_id: r.site_quality for r in score_quality(docs, labels).collect()}
    assert len(site) == 404
    assert site[0] < 0.5 < site[400] < 1
    assert site[1] > 0.95
    assert abs(site[401] - 0.9) < 0.02 and abs(site[402] - 0.9) < 0.05
    without = score_quality(docs, labels.limit(0)).collect()
    assert {r.site_quality for r in without} == {0.5} and {r.score for r in without} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_held_out_accuracy(spark):
    data_dir = sf_dir("0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    scored = quality_job(spark, data_dir)
    assert scored.count() == spark.read.parquet(f"{data_dir}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.keep == (r.quality == 1) for r in rows) / len(rows) > 0.98
