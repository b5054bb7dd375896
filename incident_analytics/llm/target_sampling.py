"""Draws the documents whose words resemble a target collection.

Every run of one to three words falls into one of 10,000 buckets.  A bucket's gain is
the logarithm of how much more frequent it is in the target texts than in the
documents, and a document's weight is the sum of its gains.  Adding Gumbel noise to the
weights and taking the highest scores draws documents without replacement, with chances
in proportion to the importance weights.

The gains are one array, so the scores are computed in a single pass.  The scores are
stored, and the lowest drawn one is found by bisection: each count over the stored
scores settles four halvings.  Rows of that score are told apart by id in the same way.
Only the drawn rows are sorted, by ranges, to number them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.checksums import crc32_spans, moved
from incident_analytics.llm.tables import stored
from incident_analytics.llm.words import ALPHANUMERIC, Words, text_slices
from incident_analytics.operators.ordering import with_position

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42

#: Thresholds counted in one job: this many parts settle four halvings at once.
_PARTS = 16


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text number of each run of words, and the words of each text."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    sizes = words.ends - words.starts
    word = crc32_spans(words.data, words.starts, words.ends)
    space = np.full(len(word), crc32_spans(np.array([0x20], np.uint8), np.zeros(1, int), np.ones(1, int))[0])
    after_space = moved(space, sizes) ^ word
    text = np.repeat(np.arange(len(texts)), words.counts)
    run, buckets, owners = word, [word % BUCKETS], [text]
    for more in range(1, LONGEST_RUN):
        run = moved(run[:-1], 1 + sizes[more:]) ^ after_space[more:]
        inside = text[more:] == text[: len(run)]
        buckets.append(run[inside] % BUCKETS)
        owners.append(text[more:][inside])
    return np.concatenate(buckets), np.concatenate(owners), words.counts


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                seen += np.bincount(_features(texts)[0], minlength=BUCKETS)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": used, "runs": seen[used]})

    found = docs.select("text").mapInArrow(count, "bucket long, runs long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, runs in found.groupBy("bucket").agg(F.sum("runs")).collect():
        out[bucket] = runs
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, in thousandths, from both collections' counts."""
    more = (target + 1.0) * (source.sum() + float(len(source)))
    less = (source + 1.0) * (target.sum() + float(len(target)))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def _weigh(shared):
    """A column function from texts to their words, runs of words and weight."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [np.zeros((3, 0), np.int64)]
            for texts in text_slices(column):
                buckets, text, n_words = _features(texts)
                runs = np.bincount(text, minlength=len(texts))
                # Sums of whole numbers below 2**53 are exact in doubles.
                weight = np.bincount(text, shared.value[buckets], len(texts))
                found.append(np.stack([n_words, runs, weight.astype(np.int64)]))
            values = np.concatenate(found, axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(v) for v in values], ["n_words", "n_features", "weight"]
            )

    return weigh


def largest_reached(rows: DataFrame, value: F.Column, wanted: int) -> int:
    """The largest number that ``value`` reaches in at least ``wanted`` of the ``rows``."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        steps = sorted({low - (low - high) * i // _PARTS for i in range(1, _PARTS + 1)} - {low})
        counts = rows.agg(*(F.count_if(value >= F.lit(s)) for s in steps)).first()
        low = max((s for s, n in zip(steps, counts) if n >= wanted), default=low)
        high = min((s - 1 for s, n in zip(steps, counts) if n < wanted), default=high)
    return low


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The columns doc_id, n_words, n_features, weight and score of each document.

    A null or empty text has no words and the weight 0.  The noise depends on the id
    alone, so repeated rows have equal scores; a null id counts as empty.
    """
    found = gains(bucket_counts(docs), bucket_counts(target))
    weigh = _weigh(docs.sparkSession.sparkContext.broadcast(found))
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    scored = docs.select("doc_id", weigh("text").alias("found"), noise.alias("noise"))
    return scored.select("doc_id", "found.*", (F.col("found.weight") + F.col("noise")).alias("score"))


def draw_like_target(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every document (doc_id, text) with its score, and its ``rank`` if it is drawn.

    Of the documents with 20 words or more, 5% are drawn, rounded down: those of the
    highest scores, smaller ids first where scores are equal (null ids last).  Rows that
    repeat an id and text are drawn one by one.  ``doc_id`` is a whole number.
    """
    scored = stored(score_documents(docs, target), "scores")
    long_enough = F.col("n_words") >= LEAST_WORDS
    # Falls where the id rises, over the whole range of ids.
    by_id = F.coalesce(F.bitwise_not("doc_id"), F.lit(-(1 << 63))).cast("long")
    wanted = scored.where(long_enough).count() * DRAWN_PERCENT // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))

    score = F.col("score")
    lowest = largest_reached(scored.where(long_enough), score, wanted)
    tied = scored.where(long_enough & (score == lowest))
    above = scored.where(long_enough & (score > lowest)).count()
    last = largest_reached(tied, by_id, wanted - above)
    drawn = long_enough & ((score > lowest) | (score == lowest) & (by_id >= last))
    ranked = with_position(
        scored.where(drawn).withColumn("by_id", by_id), [score.desc(), F.col("by_id").desc()], "rank"
    )
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank")
    rest = scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank).unionByName(rest)


def target_sampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws the documents that are most like the benchmark texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_like_target(docs, target)
