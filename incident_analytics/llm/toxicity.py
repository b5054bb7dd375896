"""Toxicity scores from logistic regression trained with FTRL-proximal.

A text's features are its distinct words, word pairs and pairs with one word
between, hashed to ``2**TABLE_BITS`` slots.  FTRL-proximal gives each slot its own
learning rate and, through its L1 term, leaves all but some hundred weights at
zero, so the model is a table of fixed size that every task can hold.

Features are taken from the texts in parallel.  The fit itself reads at most
about ``MAX_TRAINING_ROWS`` labelled rows in one task, because FTRL learns from one
row after another; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.llm.tables import unused_name
from incident_analytics.llm.words import ALPHANUMERIC, Words, mix, over_text_slices

TABLE_BITS = 20
#: Bound on the labelled rows that the fit reads; more are thinned out by a hash of their id.
MAX_TRAINING_ROWS = 20_000
EPOCHS = 5
LEARNING_RATE = 1.0
L1 = 6.0
#: Weight of a toxic row in the fit; toxic texts are rare.
TOXIC_WEIGHT = 2.0

_A = np.uint64(0xD6E8FEB86659FD93)


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words, pairs and skip pairs, and the text each belongs to."""
    hashes, text = words.hashes, np.repeat(np.arange(len(words.counts)), words.counts)
    grams, texts = [mix(hashes)], [text]
    for gap in (1, 2):
        inside = text[gap:] == text[:-gap]
        grams.append(mix(hashes[:-gap] * _A + hashes[gap:] + np.uint64(gap))[inside])
        texts.append(text[gap:][inside])
    slots = np.concatenate(grams) >> np.uint64(64 - TABLE_BITS)
    return slots.astype(np.int32), np.concatenate(texts)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def each(part: pa.Array) -> pa.Array:
        slots, text = _slots(Words(part, ALPHANUMERIC, lower=True))
        both = np.unique((text.astype(np.int64) << TABLE_BITS) | slots)
        ends = np.searchsorted(both, np.arange(len(part) + 1, dtype=np.int64) << TABLE_BITS)
        values = pa.array((both & ((1 << TABLE_BITS) - 1)).astype(np.int32))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)

    return over_text_slices(texts, each)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Learns from rows (order, toxic, slots); gives the weights that are not zero
    and, as slot -1, the intercept."""
    rows = []
    for batch in batches:
        order, toxic, slots = (batch.column(i) for i in range(3))
        for i in range(batch.num_rows):
            x = slots[i].values.to_numpy(zero_copy_only=False).copy()
            rows.append((order[i].as_py(), toxic[i].as_py(), x))
    rows.sort(key=lambda row: row[:2])
    z, n = np.zeros(1 << TABLE_BITS), np.zeros(1 << TABLE_BITS)
    z0 = n0 = 0.0

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) * LEARNING_RATE / (1 + np.sqrt(n)))

    for _ in range(EPOCHS):
        for _, toxic, x in rows:
            zx, nx = z[x], n[x]
            w, w0 = weights(zx, nx), -z0 * LEARNING_RATE / (1 + n0**0.5)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + w0, -30, 30))) - toxic
            error *= TOXIC_WEIGHT if toxic else 1
            step = (np.sqrt(nx + error**2) - np.sqrt(nx)) / LEARNING_RATE
            z[x], n[x] = zx + error - step * w, nx + error**2
            step = ((n0 + error**2) ** 0.5 - n0**0.5) / LEARNING_RATE
            z0, n0 = z0 + error - step * w0, n0 + error**2
    w = weights(z, n)
    used = np.flatnonzero(w)
    # Without a toxic example nothing is known to be toxic.
    known = any(toxic for _, toxic, _ in rows)
    w0 = -z0 * LEARNING_RATE / (1 + n0**0.5) if known else -30.0
    yield pa.RecordBatch.from_pydict(
        {"slot": np.append(used, -1).astype(np.int32), "weight": np.append(w[used], w0)}
    )


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The weight of each slot, and last the intercept, from ``labels`` (doc_id,
    toxic) and the texts of those documents.

    Rows without an id or a label are left out.  If there are no toxic examples,
    the model calls nothing toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    share = min(1.0, MAX_TRAINING_ROWS / max(labels.count(), 1))
    order = F.xxhash64("doc_id")
    chosen = labels.where(F.pmod(order, F.lit(1 << 62)) < F.lit(int(share * (1 << 62))))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select(order.alias("order"), "toxic", _features("text").alias("slots"))
    found = rows.repartition(1).mapInArrow(_fit, "slot int, weight double").collect()
    model = np.zeros((1 << TABLE_BITS) + 1, np.float32)
    for slot, weight in found or [(-1, -30.0)]:
        model[slot] = weight
    return model


def toxicity(spark: SparkSession, model: np.ndarray):
    """A column function that scores texts from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def each(texts: pa.Array) -> pa.Array:
        weights = shared.value
        slots, text = _slots(Words(texts, ALPHANUMERIC, lower=True))
        used = weights[slots] != 0
        both = np.unique((text[used].astype(np.int64) << TABLE_BITS) | slots[used])
        values = weights[both & ((1 << TABLE_BITS) - 1)].astype(np.float64)
        total = np.bincount(both >> TABLE_BITS, values, len(texts)) + weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    @F.arrow_udf(T.DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return over_text_slices(texts, each)

    return score


def _held_out() -> F.Column:
    """Whether a document's label is kept away from the fit, to measure accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, from a model that learns from four fifths
    of the labels; the last fifth, ``held_out``, measures it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~_held_out())
    score = toxicity(spark, train(docs, labels))
    scored = docs.select("doc_id", _held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more, learned from ``labels``."""
    score = toxicity(docs.sparkSession, train(docs, labels))
    name = unused_name(docs, "toxicity")
    return docs.withColumn(name, score("text")).where(F.col(name) < 0.5).drop(name)
