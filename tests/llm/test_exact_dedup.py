import hashlib
import re

from incident_analytics.llm.exact_dedup import (
    DigestIndex,
    drop_copies,
    exact_copies_job,
    find_copies,
)
from incident_analytics.session import fresh_folder

DOCS = [
    (5, "one two"),
    (3, "onetwo"),
    (9, "one  two"),
    (4, "one\t\ntwo"),
    (7, None),
    (8, ""),
    (1, "  "),
    (2, "One two"),
    (None, "alone"),
    (6, "twice"),
    (6, "twice"),
    (10, "long " * 100_000),
    (11, "long "),
]


def expected(docs):
    groups = {}
    for doc_id, text in docs:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(bare, []).append((doc_id, text or ""))
    out = []
    for bare, rows in groups.items():
        keep = min(rows, key=lambda r: (-len(r[1]), r[0] is None, r[0] or 0))[0]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        out += [(d, keep, len(rows), d == keep, digest) for d, _ in rows]
    return sorted(out, key=str)


def index(spark):
    return DigestIndex(spark, fresh_folder(spark, "test-index"), buckets=4)


def test_small_rows_match_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    got = [tuple(r) for r in find_copies(docs, index(spark)).collect()]
    assert sorted(got, key=str) == expected(DOCS)


def test_dropping_keeps_one_row_a_text_with_its_columns(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    docs = docs.selectExpr("*", "'x' AS digest", "2 AS kept")
    kept = drop_copies(docs, index(spark))
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(
        ["4", "1", "2", "None", "6", "10", "11"]
    )
    assert drop_copies(docs.limit(0), index(spark)).count() == 0


def test_later_batches_meet_the_texts_of_earlier_ones(spark):
    folder = fresh_folder(spark, "test-index")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    second = spark.createDataFrame([(0, "a "), (3, "c")], "doc_id long, text string")
    drop_copies(first, DigestIndex(spark, folder, buckets=4)).count()
    reopened = DigestIndex(spark, folder, buckets=4)
    assert [r.doc_id for r in drop_copies(second, reopened).collect()] == [3]
    # A batch that is loaded again gives the same rows and adds nothing.
    assert sorted(r.doc_id for r in drop_copies(first, reopened).collect()) == [1, 2]
    assert DigestIndex(spark, folder, buckets=4).read().count() == 3


def test_stored_documents_match_brute_force(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    got = [tuple(r) for r in exact_copies_job(spark, small_dir).collect()]
    assert sorted(got, key=str) == expected([tuple(r) for r in docs.collect()])
