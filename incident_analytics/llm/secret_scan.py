"""Finds secrets in documents and removes false positives with a random forest.

A candidate is a run of letters, digits and key characters with a digit in it: keys
and passwords, but also part numbers and addresses.  So is any value after a name such
as "password" or "key", whatever its length and characters.  A forest that learns from
labelled findings tells them apart by the candidate's length, its changes between
kinds of characters, how much of it is made of letter sequences common in the
documents, where it comes from, the words around it, and whether it is assigned to one.

Collections without reviewed findings can start from ``label_by_rules``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.tables import stored
from incident_analytics.llm.words import text_bytes, text_slices

CANDIDATE = re.compile(rb"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*[0-9])[A-Za-z0-9+/_.-]{12,}={0,2}")
_NAMES = b"password passwd passphrase passcode pwd secret token key credential".split()
_NAME = b"(?:" + b"|".join(_NAMES) + b")"
#: A name of a secret up to its value, which is in quotes or ends at white space.  The
#: value is only looked at, because it can be a name itself, as in "secret key: ...".
NAMED = re.compile(
    rb"(?:" + _NAME + rb"[\w-]{0,40}[\"'\]]{0,2}\s{0,20}[:=]{1,3}>?\s{0,20}"
    rb"|(?<![a-z0-9])" + _NAME + rb"s?\s{1,20}(?:is\s{1,20})?)"
    rb"""(?="((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|(\S+))""",
    re.IGNORECASE,
)
#: Bound on the labelled findings that the forest is fitted to.
MAX_TRAINING_ROWS = 20_000
TREES = 40
DEPTH = 8
#: Indicators that the words before and after and the origin are hashed to.
SLOTS = 16

#: What stands between a name and the value assigned to it.
_ASSIGNS = re.compile(rb"[:=]>?[\s\"']{0,20}$")
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NEAR = 40
_LETTERS = np.zeros(256, np.int64)
_LETTERS[[*range(0x41, 0x5B)]] = _LETTERS[[*range(0x61, 0x7B)]] = np.arange(1, 27)
_KINDS = np.full(256, 3)
for _kind, (_low, _high) in enumerate([(0x41, 0x5B), (0x61, 0x7B), (0x30, 0x3A)]):
    _KINDS[_low:_high] = _kind


def _triples(data: np.ndarray) -> np.ndarray:
    """Codes of the three-letter sequences in some bytes, case ignored."""
    letters = _LETTERS[data]
    whole = (letters[:-2] > 0) & (letters[1:-1] > 0) & (letters[2:] > 0)
    return ((letters[:-2] << 10) | (letters[1:-1] << 5) | letters[2:])[whole]


def common_triples(docs: DataFrame) -> np.ndarray:
    """Whether each three-letter sequence is common: one of those that make up 95% of
    all such sequences in the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 15, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                total += np.bincount(_triples(text_bytes(texts)[0]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"triple": used, "n": total[used]})

    found = docs.select("text").mapInArrow(count, "triple long, n long")
    counts = np.zeros(1 << 15, np.int64)
    for triple, n in found.groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] = n
    order = np.argsort(-counts, kind="stable")
    common = np.zeros(len(counts), bool)
    common[order[np.cumsum(counts[order]) <= 0.95 * counts.sum()]] = True
    return common


def _spans(data: bytes) -> list[tuple[int, int]]:
    """First byte and end of each candidate; of two with the same start, the longer."""
    ends = {m.start(): m.end() for m in CANDIDATE.finditer(data)}
    lower = data.lower()
    # Most texts have none of the names, which a plain search tells much faster.
    for m in NAMED.finditer(data) if any(name in lower for name in _NAMES) else ():
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(m[3].rstrip(b".,;:)]}>\"'`"))
        if end > start:
            ends[start] = max(end, ends.get(start, 0))
    return sorted(ends.items())


def _features(
    candidate: bytes, before: bytes, after: bytes, path: str, assigned: bool, common: np.ndarray
) -> list[float]:
    data = np.frombuffer(candidate, np.uint8)
    kinds, triples = _KINDS[data], _triples(data)
    near = np.zeros(3 * SLOTS)
    for i, word in enumerate((before, after, path.encode())):
        near[i * SLOTS + xxhash.xxh32_intdigest(word) % SLOTS] = 1
    return [
        float(len(data)),
        float((kinds[1:] != kinds[:-1]).sum() / max(len(data) - 1, 1)),
        *(float((kinds == k).mean()) for k in range(4)),
        float(common[triples].sum() / max(len(data) - 2, 1)),
        float(assigned),
        *near.tolist(),
    ]


_FOUND = "doc_id long, start long, candidate string, before string, assigned boolean, features array<double>"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs`` (doc_id, text, path): ``start``, its first byte in
    the UTF-8 text; the ``candidate``; the word ``before`` it; whether a colon or equals sign
    assigns it (``assigned``); and its ``features``.

    Null and empty texts have none.  A null path is one of its own."""
    shared = docs.sparkSession.sparkContext.broadcast(common_triples(docs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, path, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = (text or "").encode()
                for start, end in _spans(data):
                    left = _WORD.findall(data[max(start - _NEAR, 0) : start].lower())
                    right = _WORD.findall(data[end : end + _NEAR].lower())
                    before, after = (left or [b""])[-1], (right or [b""])[0]
                    assigned = bool(_ASSIGNS.search(data[max(start - _NEAR, 0) : start]))
                    values = _features(data[start:end], before, after, path or "", assigned, shared.value)
                    found = data[start:end].decode()
                    rows.append((doc_id, start, found, before.decode(errors="ignore"), assigned, values))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.list_(pa.float64())]
            names = ["doc_id", "start", "candidate", "before", "assigned", "features"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names
            )

    columns = (F.col("doc_id").cast("long"), F.col("path").cast("string"), F.col("text"))
    return stored(docs.select(*columns).mapInArrow(find, _FOUND), "candidates")


def label_by_rules(candidates: DataFrame) -> F.Column:
    """Whether a candidate is a secret by plain rules, for collections without findings.

    It is if it has the form of an access key, or if it follows a name that the search
    knows and is either assigned to it or looks like a key itself: 12 characters or more
    with letters and digits.  An ordinary word after "key" or "token" is none."""
    names = "|".join(name.decode() for name in _NAMES)
    named = candidates["before"].rlike(f"(?:{names})s?$")
    is_key = candidates["candidate"].rlike("^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_.-]{12,}={0,2}$")
    return candidates["candidate"].rlike("^AKIA[0-9A-Z]{16}$") | (named & (candidates["assigned"] | is_key))


def score_candidates(candidates: DataFrame, findings: DataFrame) -> DataFrame:
    """``candidates`` with ``score``, from 0 to 1: how likely each is a secret.

    ``findings`` (doc_id, start, secret) are candidates labelled 1 for a secret and 0
    for a false positive.  Without examples of both kinds every score is the share of
    secrets among the findings, or 0 if there are none.
    """
    findings = findings.select("doc_id", "start", F.col("secret").cast("double").alias("label"))
    findings = findings.dropna().dropDuplicates(["doc_id", "start"])
    n, mean = findings.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).head()
    if mean in (0.0, 1.0):
        return candidates.withColumn("score", F.lit(mean))
    share = int(min(1.0, MAX_TRAINING_ROWS / n) * (1 << 62))
    chosen = findings.where(F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 62)) < F.lit(share))
    vectors = candidates.withColumn("vector", array_to_vector("features"))
    forest = RandomForestClassifier(featuresCol="vector", numTrees=TREES, maxDepth=DEPTH, seed=1)
    model = forest.fit(vectors.join(chosen, ["doc_id", "start"]).select("vector", "label"))
    scored = model.transform(vectors).withColumn("score", vector_to_array("probability")[1])
    return scored.select(*candidates.columns, "score")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all candidates in the documents.  The forest learns from the rules' labels on
    four fifths of the documents; ``held_out`` marks the candidates of the others."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("path", F.col("source"))
    candidates = find_candidates(docs)
    secret = label_by_rules(candidates)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    findings = candidates.where(~held_out).select("doc_id", "start", secret.cast("int").alias("secret"))
    return score_candidates(candidates.withColumn("labelled", secret), findings).select(
        "doc_id",
        "start",
        F.sha2("candidate", 256).alias("candidate_sha256"),
        "score",
        (F.col("score") >= 0.5).alias("secret"),
        "labelled",
        held_out.alias("held_out"),
    )
