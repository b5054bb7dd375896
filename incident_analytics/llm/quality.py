"""Document quality by hierarchical empirical Bayes.

Two things speak for a document: its own text and the site it comes from.  The text's
evidence is the log likelihood ratio of simple measures (capitals, punctuation,
repeated words and the like), counted from labelled documents.  The site's share of
good documents is estimated at two levels, host and path.  A path with few labels is
drawn towards its host and a host with few labels towards the whole collection, and
how strongly follows from how much the sites differ.  Everything is learned by grouped
aggregation; only tables of fixed size reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.llm.tables import stored
from incident_analytics.llm.words import NOT_SPACE, Words, over_text_slices

#: Levels that each measure is cut into.
LEVELS = 24
MEASURES = (
    "capitals",
    "marks",
    "digits",
    "words without letters",
    "repeats of the word before",
    "word length",
    "distinct words",
    "words",
)

_CODES = np.arange(256)
_CAPITAL = (_CODES >= 0x41) & (_CODES <= 0x5A)
_DIGIT = (_CODES >= 0x30) & (_CODES <= 0x39)
_LETTER = _CAPITAL | ((_CODES >= 0x61) & (_CODES <= 0x7A)) | (_CODES >= 0x80)


def _levels(texts: pa.Array) -> pa.Array:
    words = Words(texts, NOT_SPACE)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    size = np.bincount(owner, words.ends - words.starts, len(texts))
    inside = np.zeros(len(words.data) + 1, np.int64)

    def share(kind: np.ndarray) -> np.ndarray:
        np.cumsum(kind[words.data], out=inside[1:])
        total = np.bincount(owner, inside[words.ends] - inside[words.starts], len(texts))
        return total / np.maximum(size, 1)

    distinct = np.unique(np.stack([owner, words.hashes.view(np.int64)]), axis=1)[0]
    many = np.maximum(words.counts, 1)
    np.cumsum((_LETTER | _DIGIT)[words.data], out=inside[1:])
    bare = inside[words.ends] == inside[words.starts]
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    measures = [
        share(_CAPITAL) * LEVELS,
        share(~_LETTER & ~_DIGIT) * LEVELS * 2,
        share(_DIGIT) * LEVELS * 2,
        np.bincount(owner, bare, len(texts)) / many * LEVELS * 2,
        np.bincount(owner, again, len(texts)) / many * LEVELS * 2,
        size / many,
        np.bincount(distinct.astype(np.int64), minlength=len(texts)) / many * LEVELS,
        np.log2(words.counts + 1),
    ]
    levels = np.stack([np.minimum(m, LEVELS - 1).astype(np.int32) for m in measures], axis=1)
    ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * len(MEASURES))
    return pa.ListArray.from_arrays(ends, pa.array(levels.ravel()))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def text_levels(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The level of each of ``MEASURES``; null counts as empty."""
    return over_text_slices(texts, _levels)


def _evidence(labelled: DataFrame) -> F.Column:
    """The sum of the measures' log likelihood ratios, good against bad.
    They are halved, because the measures overlap."""
    seen = labelled.select("good", F.posexplode("levels").alias("measure", "level"))
    counts = np.ones((2, len(MEASURES), LEVELS))
    for r in seen.groupBy("good", "measure", "level").count().collect():
        counts[r.good, r.measure, r.level] += r["count"]
    share = counts / counts.sum(axis=2, keepdims=True)
    table = 0.5 * np.log(share[1] / share[0])
    column = F.lit(0.0)
    for i, row in enumerate(table):
        column = column + F.get(F.array(*map(F.lit, row.tolist())), F.col("levels")[i])
    return column


def _shrunk(sites: DataFrame, prior: F.Column) -> F.Column:
    """The posterior share of good documents of each row (good, n) of ``sites``.

    The weight of the prior, in documents, comes from the sites' own spread: the less
    they differ beyond chance, the more each is drawn to the prior."""
    share = F.col("good") / F.col("n")
    r = sites.where("n > 1").agg(
        F.count("*").alias("sites"),
        F.sum("n").alias("n"),
        (F.sum("good") / F.sum("n")).alias("mean"),
        F.sum(F.col("n") * share * share).alias("squares"),
    ).head()
    weight = 1000.0
    if r.sites > 1 and 0 < r.mean < 1:
        chance = r.mean * (1 - r.mean)
        spread = r.squares / r.n - r.mean**2 - chance * r.sites / r.n
        if spread > 0:
            weight = min(max(chance / spread - 1, 1.0), 1000.0)
    return (F.col("good") + weight * prior) / (F.col("n") + weight)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The quality of each document of ``docs`` (doc_id, text, host, path), learned from
    ``labels`` (doc_id, quality: 1 good, 0 bad).

    One row per document: ``doc_id``, ``site_quality``, the share of good documents
    expected of its path, and ``score`` from 0 to 1.  A path or host without labels
    has its host's or the collection's share; a null host or path is a site like any
    other.  Without labels every site has 0.5 and every text no evidence.
    """
    host, path = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("host", "path"))
    rows = stored(docs.select("doc_id", host, path, text_levels("text").alias("levels")), "levels")
    good = labels.select("doc_id", F.col("quality").cast("int").alias("good")).dropna()
    labelled = stored(rows.join(good, "doc_id"), "labelled")

    total = labelled.agg(F.coalesce((F.sum("good") + 1) / (F.count("*") + 2), F.lit(0.5))).head()[0]
    count = (F.sum("good").alias("good"), F.count("*").alias("n"))
    paths = labelled.groupBy("host", "path").agg(*count)
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    hosts = hosts.select("host", _shrunk(hosts, F.lit(total)).alias("host_quality"))
    paths = paths.join(hosts, "host")
    paths = paths.select("host", "path", _shrunk(paths, F.col("host_quality")).alias("path_quality"))

    site = F.coalesce("path_quality", "host_quality", F.lit(total))
    scored = rows.join(hosts, "host", "left").join(paths, ["host", "path"], "left")
    scored = scored.select("doc_id", "levels", site.alias("site_quality"))
    odds = F.log(F.col("site_quality") / (1 - F.col("site_quality"))) + _evidence(labelled)
    return scored.select("doc_id", "site_quality", (1 / (1 + F.exp(-odds))).alias("score"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality and whether to keep it.  The source is the host, its
    language sections are the paths.  A fifth of the labels is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    sites = docs.select("doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    scored = score_quality(sites, labels)
    return scored.select("*", (F.col("score") >= 0.5).alias("keep"), held_out.alias("held_out"))
