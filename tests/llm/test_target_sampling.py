import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from incident_analytics.llm.target_sampling import draw_like_target, largest_reached, target_sampling_job

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def features(text):
    found = words(text)
    runs = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target):
    """The drawn documents, from the definition, one document at a time."""
    own, other = (Counter(b for text in texts for b in features(text)) for texts in ([t for _, t in docs], target))
    s, t = sum(own.values()), sum(other.values())
    gain = lambda b: math.floor(
        1000 * math.log((other[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))
    )
    rows, long_enough = [], []
    for i, (doc_id, text) in enumerate(docs):
        found = features(text)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None])
        if len(words(text)) >= 20:
            long_enough.append(i)
    long_enough.sort(key=lambda i: (-rows[i][3], rows[i][0] is None, rows[i][0] or 0))
    for rank, i in enumerate(long_enough[: 5 * len(long_enough) // 100], 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows), key=str)


def test_odd_rows_match_the_definition(spark):
    made = lambda i: " ".join(f"Word{(i * k) % 37}" for k in range(15 + i % 10))
    docs = [(i, made(i)) for i in range(200)]
    docs += [(7, made(7)), (None, made(9)), (300, None), (301, ""), (302, "...!"), (303, "É" * 200 + " x " * 50)]
    docs += [(304, "long text of words " * 40_000)]
    target = ["word1 word2 word3 word4", None, "Word5"]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "'x' AS rank")
    found = draw_like_target(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == COLUMNS
    got = sorted(map(tuple, found.collect()), key=str)
    assert got == expected(docs, target)
    assert sum(r[4] is not None for r in got) == 5


def test_equal_scores_are_drawn_by_id(spark):
    """Rows that repeat a score and an id still give the exact number of ranks."""
    docs = [(1, "same words again " * 10)] * 50 + [(2, "same words again " * 10)] * 50
    table = spark.createDataFrame(docs, "doc_id long, text string")
    ranks = [r.rank for r in draw_like_target(table, table).collect() if r.rank]
    assert sorted(ranks) == [1, 2, 3, 4, 5]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert draw_like_target(empty, empty).collect() == []


def test_bisection_finds_the_cutoff(spark):
    values = [(-5,), (3,), (3,), (3,), (900_000_000_000,), (None,)]
    rows = spark.createDataFrame(values, "v long")
    assert [largest_reached(rows, F.col("v"), n) for n in range(1, 6)] == [900_000_000_000, 3, 3, 3, -5]


def test_stored_documents_match_the_definition(spark, small_dir):
    read = lambda name, *columns: [
        tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(*columns).collect()
    ]
    want = expected(read("documents", "doc_id", "text"), [t for (t,) in read("benchmark", "text")])
    assert sorted(map(tuple, target_sampling_job(spark, small_dir).collect()), key=str) == want
