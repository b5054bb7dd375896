import math
import re
from collections import Counter
from itertools import combinations

from incident_analytics.llm.near_dedup import (
    connected_components,
    drop_near_copies,
    find_near_copies,
    near_copies_job,
)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words)


def classes(docs, similarity=0.8, weight=lambda share: 1):
    """Smallest id of each document's class, from all pairs of documents; ``weight`` is
    that of a shingle in a share of the documents."""
    sets = [shingles(t) for _, t in docs]
    texts_with = Counter(s for own in sets for s in own)
    sets = [Counter({s: n * weight(texts_with[s] / len(docs)) for s, n in own.items()}) for own in sets]
    label = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        a, b = sets[i], sets[j]
        both = sum((a | b).values())
        if (docs[i][1] or "") == (docs[j][1] or "") or both and sum((a & b).values()) / both >= similarity:
            old, new = label[j], label[i]
            label = [new if x == old else x for x in label]
    return [min(d for (d, _), x in zip(docs, label) if x == own) for own in label]


BASE = " ".join(f"word{i * 7919 % 1000}" for i in range(200))
DOCS = [
    (4, BASE),
    (3, BASE + " and an end"),
    (5, "a start and " + BASE.upper()),
    (6, BASE.replace("word919", "other")),
    (7, " ".join(BASE.split()[:100])),
    (8, "short text"),
    (9, "Short, text!"),
    (10, None),
    (11, ""),
    (12, "..."),
    (13, "same words " * 30_000),
    (14, "same words " * 30_001),
    (4, BASE),
]


def test_small_rows_match_all_pairs(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS label")
    found = find_near_copies(docs).collect()
    got = sorted((r.doc_id, r.class_id) for r in found)
    assert got == sorted(zip((d for d, _ in DOCS), classes(DOCS)))
    assert {r.class_size for r in found if r.class_id == 3} == {5}


def test_one_document_of_each_class_stays(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "'x' AS digest")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes(DOCS)))
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_pairs_inside_a_large_group_with_a_template(spark):
    """Texts with a common template are no copies of each other, but pairs among them are."""
    made = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    template = made("template", 168)
    docs = [(i, f"{template} {made(f'pair{i // 2}', 18)} {made(f'own{i}', 14)}") for i in range(600)]
    docs += [(i, made(f"other{i}", 9)) for i in range(600, 1300)]
    assert classes(docs[:6]) == [0, 0, 2, 2, 4, 4]
    found = find_near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 if i < 600 else i for i, _ in docs}


def test_a_passage_in_most_texts_counts_less_in_any_table(spark):
    made = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    passage = made("passage", 120)
    docs = [(i, f"{passage} {made(f'pair{i // 2}', 50)} {made(f'own{i}', 4 + i)}") for i in range(20)]
    docs += [(i, made(f"other{i}", 50)) for i in range(20, 24)]
    weight = lambda share: min(1, max(0.5, -math.log2(share)))
    want = classes(docs, weight=weight)
    assert len(set(classes(docs))) < len(set(want)) < len(docs)
    for copies in (1, 50):
        table = spark.createDataFrame(docs * copies, "doc_id long, text string")
        assert {r.doc_id: r.class_id for r in find_near_copies(table).collect()} == dict(zip(range(24), want))


def test_a_table_of_near_copies_only_is_one_class(spark):
    docs = spark.createDataFrame(DOCS[:2], "doc_id long, text string")
    assert {r.class_id for r in find_near_copies(docs).collect()} == {3}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101)]
    labels = connected_components(spark.createDataFrame(links, "node long, leader long"))
    assert {r.node: r.label for r in labels.collect()} == {
        **dict.fromkeys(range(41), 0),
        100: 100,
        101: 100,
    }


def test_stored_documents_match_all_pairs(spark, small_dir):
    docs = [
        tuple(r)
        for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    ]
    got = {r.doc_id: r.class_id for r in near_copies_job(spark, small_dir).collect()}
    assert got == dict(zip((d for d, _ in docs), classes(docs)))
