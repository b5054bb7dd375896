import hashlib
import random
import re

from incident_analytics.llm.substring_dedup import remove_repeats, repeats_job

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, window=20):
    """Every window looked up among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def digests(rows):
    return {r.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in rows}


def test_small_rows_match_brute_force(spark):
    pick = random.Random(3)
    draw = lambda n: " ".join(pick.choice("abcdefgh") * pick.randint(1, 2) for _ in range(n))
    passages = [draw(n) for n in (19, 20, 21, 35, 60)]
    docs = [(i, f"{draw(pick.randint(0, 30))}\t{pick.choice(passages)}\n{draw(5)}") for i in range(60)]
    docs += [(60, None), (61, ""), (62, "x " * 5000), (63, "ab cd " * 40), (64, passages[4]), (65, passages[4])]
    docs += [(66, draw(30_000)), (67, "größe " + passages[3] + " ende"), (68, passages[1])]
    pick.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS doc")
    assert digests(remove_repeats(table.repartition(3)).collect()) == expected(docs)
    assert remove_repeats(table.limit(0)).count() == 0


def test_rows_that_share_an_id_are_one_document(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    rows = remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("1", 0), ("1", 0), ("None", 40)]


def test_stored_documents_match_brute_force(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in repeats_job(spark, mid_dir).collect()}
    want = expected(docs)
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 0
