import re

from incident_analytics.llm.license_scan import PASSAGES, PHRASES, license_scan_job, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrases(text):
    """Word count, phrase count, first and last start, labels: by comparing every place."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [
        (i, label)
        for i in range(len(words))
        for label, phrase in PHRASES
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(at, default=None), max(at, default=None), labels


BSD = dict(PASSAGES)["bsd"]
DOCS = [
    (1, "Under the MIT-License, or the Apache License; mit license"),
    (2, "GNU General Public License and general public things public license"),
    (3, None),
    (4, ""),
    (5, "mit"),
    (6, "Ümit license größe"),
    (7, "word " * 30_000 + "general public license"),
    (8, "Intro. " + BSD.replace("source and", "source code and") + " outro"),
    (9, " ".join(BSD.split()[:6])),
    (None, "mit license"),
    (1, "mit license"),
    (1, "mit license"),
]


def test_small_rows_match_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS words")
    rows = scan_licenses(docs).collect()
    got = sorted((str(r.doc_id), *map(str, r[1:6])) for r in rows)
    assert got == sorted((str(d), *map(str, phrases(t))) for d, t in DOCS)


def test_passages_are_found_across_inserted_words(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    labels = {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).where("doc_id IN (8, 9, 5)").collect()}
    assert labels[8][0] == "bsd" and 0.9 < labels[8][1] < 1
    assert labels[9] == ("", 0.0) and labels[5] == ("", 0.0)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_a_repeated_pair_covers_one_place_of_a_passage(spark):
    text = "you may eat you may drink you may sleep you may sing you may run you may walk " * 3
    (row,) = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.labels, row.score) == ("", 0.0)


def test_stored_documents_match_brute_force(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:6] for r in license_scan_job(spark, mid_dir).collect()}
    assert got == {d: phrases(t) for d, t in docs}
    assert any(g[1] for g in got.values())
