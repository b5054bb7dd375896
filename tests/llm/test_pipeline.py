import corpus_pipeline


def test_stages_keep_the_columns_and_remove_rows(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, mid_dir).cache()
        assert docs.columns == columns
        after = docs.count()
        assert 0.5 * before < after < before
        before = after
    name, tokenize = corpus_pipeline.STAGES[-1]
    tokens = tokenize(spark, docs, mid_dir)
    assert tokens.where("decodes_to_text AND size(tokens) > 0").count() == before
