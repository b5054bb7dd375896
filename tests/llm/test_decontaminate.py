import hashlib
import re

from incident_analytics.llm import decontaminate
from incident_analytics.llm.decontaminate import (
    contamination_job,
    drop_contaminated,
    find_benchmark_passages,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    """Every window of every item compared with every position of every text."""
    out = {}
    for doc_id, text in docs:
        own, hit, names = words(text), set(), set()
        at = {}
        for size in range(1, window + 1):
            for i in range(len(own) - size + 1):
                at.setdefault(tuple(own[i : i + size]), []).append(i)
        for item, passage in items:
            w = words(passage)
            size = min(window, len(w))
            for i in range(len(w) - size + 1) if size else ():
                for j in at.get(tuple(w[i : i + size]), []):
                    hit.update(range(j, j + size))
                    names.update([] if item is None else [str(item)])
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        out[doc_id] = (len(own), len(hit), len(names), digest, bool(hit))
    return out


PASSAGE = "One two three four five six seven eight nine ten eleven twelve"
DOCS = [
    (1, f"intro {PASSAGE.upper()}! outro"),
    (2, "one two three four five six seven eight nine TEN"),
    (3, "one two three four five six seven eight nine"),
    (4, None),
    (5, ""),
    (6, "Größe zählt a a a a a a a a a a a a a größe ZäHLT"),
    (7, f"{PASSAGE} {PASSAGE}"),
    (7, f"{PASSAGE} {PASSAGE}"),
]
ITEMS = [(10, PASSAGE), (9, PASSAGE), (3, "größe zählt"), (4, "a " * 11), (5, None), (6, "..."), (None, "one"), (None, "SIX seven")]


def test_small_rows_match_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = find_benchmark_passages(docs, items, "h").select("doc_id", "h.*").collect()
    want = expected(DOCS, ITEMS)
    assert len(rows) == len(DOCS)
    for r in rows:
        names = hashlib.sha256(",".join(r.items).encode()).hexdigest()
        assert (r.n_words, r.n_hit, len(r.items), names, r.n_hit > 0) == want[r.doc_id]


def test_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    whole = find_benchmark_passages(docs, items, "h").select("doc_id", "h.n_hit", "h.items")
    whole = sorted(map(str, whole.collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 1)
    parts = find_benchmark_passages(docs, items, "h").select("doc_id", "h.n_hit", "h.items")
    assert sorted(map(str, parts.collect())) == whole


def test_dropping_keeps_clean_rows_and_their_columns(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr(
        "*", "1 AS benchmark_hits", "'x' AS n_words"
    )
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert drop_contaminated(docs, items.limit(0)).count() == len(DOCS)
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_passages_of_items_without_an_id_count(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame([(None, PASSAGE)], "item_id long, text string")
    assert sorted(r.doc_id for r in drop_contaminated(docs, items).collect()) == [3, 4, 5, 6]


def test_stored_documents_match_brute_force(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read("benchmark").select("item_id", "text").collect()]
    got = {r[0]: tuple(r)[1:] for r in contamination_job(spark, small_dir).collect()}
    assert got == expected(docs, items)
    assert any(g[-1] for g in got.values())
