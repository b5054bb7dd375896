"""Near-duplicate documents by consistent weighted sampling.

Documents are compared by their runs of five words (shingles), weighted by TF-IDF.
Improved consistent weighted sampling draws 30 samples from each document such that
two documents draw the same one with a probability equal to their weighted Jaccard
similarity.  Documents that agree on a band of samples are candidates.

A bucket of candidates is never expanded into pairs.  Its most central member, the
one that shares most buckets with others, becomes the leader, and each other member
is verified against the leaders of its buckets by exact weighted Jaccard similarity.
Bands of three samples find pairs of similarity 0.8 with a probability of 0.999.  Bands
of six split large buckets that only share boilerplate, so that families inside them
get leaders of their own.

Two members can be alike although no leader links them.  So the members of every bucket
that still holds several components are searched again, by prefix filtering: texts of
similarity 0.8 share one of their rarest shingles, and what follows it in both must be
long enough.  Each text also has a parity sketch, 256 bits of which every shingle turns
one.  Two texts differ in at least as many shingles as their sketches do in bits, so most
pairs that are not alike are dropped before their texts are read.  Classes are the
connected components of all verified links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.llm.tables import join_counted, only_kept, stored
from incident_analytics.llm.words import ALPHANUMERIC, RangeHash, Words, mix, over_text_slices, text_slices

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 10
BAND_SAMPLES = 3

_HASH_BITS = 44
_SLOT_BITS = 18
_POOL_BITS = 16
_SKETCH_BITS = 256
#: Weight of a shingle that all texts share.  With less, a table that is one family of
#: near copies would fall apart, because only the differences would count.
_LEAST_WEIGHT = 0.5
#: Allowance for rounding where similarities are compared.
_ROUNDING = 1e-9


class Shingles:
    """The distinct shingles of some texts, as sorted keys of text number and hash,
    with their counts.  A text with fewer than five words is one shingle."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, ALPHANUMERIC, lower=True)
        ranges = RangeHash(words.hashes)
        start, text = words.windows(SHINGLE_WORDS)
        short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
        hashes = np.concatenate(
            [
                ranges(start, start + SHINGLE_WORDS),
                ranges(words.first[short], words.first[short + 1]),
            ]
        ) >> np.uint64(64 - _HASH_BITS)
        text = np.concatenate([text, short]).astype(np.uint64)
        self.keys, self.counts = np.unique((text << np.uint64(_HASH_BITS)) | hashes, return_counts=True)

    @property
    def text(self) -> np.ndarray:
        return (self.keys >> np.uint64(_HASH_BITS)).astype(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        return self.keys & np.uint64((1 << _HASH_BITS) - 1)

    @property
    def slots(self) -> np.ndarray:
        return (self.hashes >> np.uint64(_HASH_BITS - _SLOT_BITS)).astype(np.int64)


def frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many texts have each of the ``2**18`` slots that shingles are hashed to, and
    the number of texts.

    Each task reports the slots that over 0.5% of its texts have, so shares are exact to
    0.5%, at any size of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0, np.zeros(1 << _SLOT_BITS, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                seen += np.bincount(Shingles(texts).slots, minlength=len(seen))
                total += len(texts)
        often = np.flatnonzero(seen > 0.005 * total)
        slots, counts = np.append(often, -1), np.append(seen[often], total)
        yield pa.RecordBatch.from_pydict({"slot": slots, "texts": counts})

    found = docs.select("text").mapInArrow(count, "slot long, texts long")
    rows = found.groupBy("slot").agg(F.sum("texts")).collect()
    counts = {slot: texts for slot, texts in rows}
    total = counts.pop(-1, 0)
    texts = np.zeros(1 << _SLOT_BITS, np.int64)
    texts[list(counts)] = list(counts.values())
    return texts, total


def inverse_frequencies(texts: np.ndarray, total: int) -> np.ndarray:
    """The IDF weight of each slot that ``texts`` of ``total`` texts have.

    A shingle in up to half of the texts weighs 1.  Beyond that its weight falls
    with log2(texts / texts with it), to ``_LEAST_WEIGHT``.  It depends on the share of
    texts alone, so a pair is judged alike in small and large tables.  The cap keeps
    large families of near copies together, whose own shingles are frequent but whose
    few differences are not.
    """
    return np.clip(np.log2(max(total, 1) / np.maximum(texts, 1)), _LEAST_WEIGHT, 1.0)


class _Pool:
    """Random draws for one sample.  ``multiplier`` deals shingles to the entries,
    and ``ranks`` orders the entries by the draw of a shingle of weight 1."""

    def __init__(self, random: np.random.Generator):
        size = 1 << _POOL_BITS
        self.multiplier = np.uint64(2 * int(random.integers(1, 1 << 62)) + 1)
        self.r = random.gamma(2, 1, size).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, size)).astype(np.float32)
        self.beta = random.uniform(0, 1, size).astype(np.float32)
        values = self.draw(np.arange(size), np.zeros(size, np.float32))
        self.order = np.sort(values)
        self.ranks = np.searchsorted(self.order, values).astype(np.uint16)

    def draw(self, entry: np.ndarray, steps: np.ndarray) -> np.ndarray:
        r = self.r[entry]
        return self.log_c[entry] - r * (steps - self.beta[entry]) - r


@cache
def _pools() -> list[_Pool]:
    random = np.random.default_rng(5)
    return [_Pool(random) for _ in range(BANDS * BAND_SAMPLES)]


def _samples(shingles: Shingles, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have any weight, and their consistent weighted samples.

    A sample is the shingle with the lowest draw, and how far its weight reaches;
    both are in the key whose minimum is taken."""
    weight = shingles.counts * weights[shingles.slots]
    used = weight > 0
    hashes = mix(shingles.hashes[used])
    log_weight = np.log(weight[used]).astype(np.float32)
    other = np.flatnonzero(log_weight)
    present, first = np.unique(shingles.text[used], return_index=True)
    out = np.zeros((len(present), BANDS * BAND_SAMPLES), np.uint64)
    high, low = np.uint64(48), np.uint64((1 << 48) - 1)
    for k, pool in enumerate(_pools() if len(present) else ()):
        dealt = hashes * pool.multiplier
        entry = (dealt >> high).astype(np.int64)
        ranks = pool.ranks[entry].astype(np.uint64)
        at = entry[other]
        steps = np.floor(log_weight[other] / pool.r[at] + pool.beta[at])
        ranks[other] = np.minimum(np.searchsorted(pool.order, pool.draw(at, steps)), 65535)
        dealt[other] += mix(steps.astype(np.int64).astype(np.uint64))
        out[:, k] = np.minimum.reduceat((ranks << high) | (dealt & low), first)
    return present, out


def _band_keys(samples: np.ndarray) -> np.ndarray:
    """Hashes of each band, and of each band together with the next one."""
    parts = samples.reshape(len(samples), BANDS, BAND_SAMPLES)
    narrow = np.zeros((len(samples), BANDS), np.uint64)
    for i in range(BAND_SAMPLES):
        narrow = mix(narrow + parts[:, :, i])
    narrow = mix(narrow + np.arange(BANDS, dtype=np.uint64))
    return np.concatenate([narrow, mix(narrow ^ mix(np.roll(narrow, 1, axis=1)))], axis=1)


def _bands(shared):
    """A column function from texts to their band keys; none for texts without weight."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def bands(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            keys, sizes = [], []
            for texts in text_slices(column):
                present, samples = _samples(Shingles(texts), shared.value)
                keys.append(_band_keys(samples).view(np.int64).ravel())
                sizes.append(np.bincount(present, minlength=len(texts)) * 2 * BANDS)
            ends = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
            values = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return bands


def _similarity(shared):
    """A column function: the weighted Jaccard similarity of two texts."""

    def each(left: pa.Array, right: pa.Array) -> np.ndarray:
        weights = shared.value
        a, b = Shingles(left), Shingles(right)
        _, i, j = np.intersect1d(a.keys, b.keys, assume_unique=True, return_indices=True)
        total = lambda s, of, n: np.bincount(s.text[of], n * weights[s.slots[of]], len(left))
        common = total(a, i, np.minimum(a.counts[i], b.counts[j]))
        both = total(a, slice(None), a.counts) + total(b, slice(None), b.counts) - common
        return np.divide(common, both, out=np.zeros(len(left)), where=both > 0)

    @F.arrow_udf(T.DoubleType())
    def similarity(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            done, out = 0, [np.zeros(0)]
            for part in text_slices(left):
                # The other side may be longer, so it is cut again.
                for other in text_slices(right.slice(done, len(part))):
                    out.append(each(left.slice(done, len(other)), other))
                    done += len(other)
            yield pa.array(np.concatenate(out))

    return similarity


def _parities(shingles: Shingles, weights: np.ndarray, texts: int) -> np.ndarray:
    """The sketch of each text: a bit for whether it has an odd number of the shingles
    dealt to that bit.  Only shingles of weight 1 count, so that texts whose
    sketches differ in n bits differ in a weight of n or more."""
    full = weights[shingles.slots] == 1
    bit = mix(shingles.hashes[full]) % np.uint64(_SKETCH_BITS)
    at = shingles.text[full] * _SKETCH_BITS + bit.astype(np.int64)
    odd = np.bincount(at, shingles.counts[full], texts * _SKETCH_BITS).astype(np.int64) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _rarest(texts_with, shared):
    """A column function: the rarest shingles of a text, one of which it has in common
    with every text of ``MIN_SIMILARITY``.

    Shingles are in one order for all texts, rare ones first.  ``rest`` is the weight of
    a shingle and all after it, ``total`` that of the text."""

    def each(texts: pa.Array) -> pa.Array:
        shingles = Shingles(texts)
        order = np.lexsort((shingles.hashes, texts_with.value[shingles.slots], shingles.text))
        text, hashes = shingles.text[order], shingles.hashes[order]
        weight = (shingles.counts * shared.value[shingles.slots])[order]
        total = np.bincount(text, weight, len(texts))
        before = np.cumsum(weight) - weight
        rest = total[text] - before + (np.cumsum(total) - total)[text]
        kept = (total[text] > 0) & (rest >= (MIN_SIMILARITY - _ROUNDING) * total[text])
        ends = np.concatenate([[0], np.bincount(text[kept], minlength=len(texts)).cumsum()])
        values = [pa.array(hashes[kept].astype(np.int64)), pa.array(rest[kept])]
        rarest = pa.StructArray.from_arrays(values, ["shingle", "rest"])
        sketch = pa.FixedSizeListArray.from_arrays(
            pa.array(_parities(shingles, shared.value, len(texts))), _SKETCH_BITS // 64
        )
        return pa.StructArray.from_arrays(
            [
                pa.array(total),
                sketch.cast(pa.list_(pa.int64())),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), rarest),
            ],
            ["total", "sketch", "rarest"],
        )

    @F.arrow_udf("struct<total: double, sketch: array<long>, rarest: array<struct<shingle: long, rest: double>>>")
    def rarest(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return over_text_slices(texts, each)

    return rarest


def _buckets(texts: DataFrame) -> DataFrame:
    """Members (bucket, node, size) of all buckets of several texts (node, bands)."""
    members = texts.select("node", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return stored(members.join(sizes, "bucket"), "buckets")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (node, leader) to verify, from the ``members`` of buckets."""
    central = members.groupBy("node").agg(F.sum("size").alias("score"))
    leaders = (
        members.join(central, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("score", "node"))["node"].alias("leader"))
    )
    pairs = members.join(leaders, "bucket").where("node != leader")
    return pairs.select("node", "leader").distinct()


def _unled_candidates(members: DataFrame, labels: DataFrame, texts: DataFrame, rarest) -> DataFrame:
    """Pairs (node, leader) of different components (``label``, ``leader_label``) that can
    be similar, among the ``members`` of all buckets that hold several components.

    Pairs inside the largest component that has a shingle are never formed, so a large
    family costs no more than its size for each text outside it."""
    sizes = labels.groupBy("label").agg(F.count("*").alias("texts"))
    labelled = members.select("bucket", "node").join(labels.join(sizes, "label"), "node", "left")
    labelled = labelled.withColumns(
        {"label": F.coalesce("label", "node"), "texts": F.coalesce("texts", F.lit(1))}
    )
    several = labelled.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    open_nodes = labelled.join(several.where("low < high"), "bucket", "left_semi")
    open_nodes = open_nodes.select("node", "label", "texts").distinct()
    found = texts.join(open_nodes, "node").select("node", "label", "texts", rarest("text").alias("found"))
    found = found.select("node", "label", "texts", "found.total", "found.sketch", F.inline("found.rarest"))
    found = stored(found, "rarest")

    several = found.groupBy("shingle").agg(
        F.min("label").alias("low"),
        F.max("label").alias("high"),
        F.max(F.struct("texts", "label"))["label"].alias("largest"),
    )
    found = found.join(several.where("low < high"), "shingle")
    found = found.withColumn("large", F.col("label") == F.col("largest"))
    found = stored(found.drop("texts", "low", "high", "largest"), "shared-rarest")
    # What two texts have in common is at least this share of their weights' sum.
    share = MIN_SIMILARITY / (1 + MIN_SIMILARITY) - _ROUNDING
    lighter = found.where(F.col("rest") >= 2 * share * F.col("total"))
    both = F.when(F.col("large"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    heavier = found.select(
        "shingle",
        F.explode(both).alias("large"),
        *(F.col(c).alias(f"leader_{c}") for c in ("node", "label", "rest", "total", "sketch")),
    )
    # How much the texts of a pair may differ, and how much they do at least.
    allowed = (1 - 2 * share) * (F.col("total") + F.col("leader_total"))
    bits = [F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("leader_sketch")[i])) for i in range(_SKETCH_BITS // 64)]
    similar = (
        (F.col("label") != F.col("leader_label"))
        & (
            (F.col("total") < F.col("leader_total"))
            | (F.col("total") == F.col("leader_total")) & (F.col("node") < F.col("leader_node"))
        )
        & (F.least("rest", "leader_rest") >= share * (F.col("total") + F.col("leader_total")))
        & (sum(bits[1:], bits[0]) <= allowed)
    )
    pairs = lighter.join(heavier, ["shingle", "large"]).where(similar)
    return pairs.select("node", F.col("leader_node").alias("leader"), "label", "leader_label").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (node, leader); the label is the
    smallest node of its component.

    Each round takes the smallest label among the neighbours, then the label of that
    label, so chains shrink by more than half.
    """
    both = links.select("node", "leader").union(links.select("leader", "node"))
    both = stored(both.toDF("node", "other").distinct(), "links")
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label"))
    while True:
        labels = stored(labels, "labels")
        near = both.join(labels.select(F.col("node").alias("other"), "label"), "other")
        nearest = near.groupBy("node").agg(F.min("label").alias("near"))
        lower = labels.join(nearest, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("step")
        )
        jump = labels.select(F.col("node").alias("step"), F.col("label").alias("jump"))
        moved = lower.join(jump, "step").select("node", "old", F.least("step", "jump").alias("label"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels


def text_digest(text: F.Column) -> F.Column:
    """128 bits, so that no two of many billions of texts share one by chance."""
    return F.unhex(F.md5(text))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """The class of near copies of each document (doc_id, text), one row each:
    ``doc_id``; ``class_id``, the smallest id in the class; ``class_size``; and
    ``node``, the hash of its text.

    Equal texts are one node.  Documents without words (null, empty, punctuation
    only) are alike only if their texts are equal; null is empty.  A null id comes
    last in its class.
    """
    context = docs.sparkSession.sparkContext
    texts_with, total = frequencies(docs)
    weights = context.broadcast(inverse_frequencies(texts_with, total))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text_digest(text).alias("node"), text.alias("text"))
    signed = stored(rows.select("doc_id", "node", _bands(weights)("text").alias("bands")), "samples")
    members = _buckets(signed.dropDuplicates(["node"]))
    pairs = stored(_candidates(members), "pairs")

    # One document of every text that is in a pair; only these are read and moved whole.
    first = signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = pairs.select("node").union(pairs.select("leader")).distinct().join(first, "node")
    texts = only_kept(rows, F.col("node"), nodes.withColumnRenamed("node", "digest"))
    texts = stored(texts.select("node", "text"), "texts")
    leaders = texts.select(F.col("node").alias("leader"), F.col("text").alias("other"))

    def verified(pairs: DataFrame) -> DataFrame:
        compared = pairs.join(texts, "node").join(leaders, "leader")
        return compared.where(_similarity(weights)("text", "other") >= MIN_SIMILARITY - _ROUNDING)

    labels = connected_components(verified(pairs).select("node", "leader"))
    rarest = _rarest(context.broadcast(texts_with), weights)
    unled = stored(_unled_candidates(members, labels, texts, rarest), "unled-pairs")
    links = verified(unled).select(F.col("label").alias("node"), F.col("leader_label").alias("leader"))
    joined = connected_components(links).toDF("label", "joined")

    classes = signed.select("doc_id", "node").join(labels, "node", "left")
    classes = classes.withColumn("label", F.coalesce("label", "node")).join(joined, "label", "left")
    classes = stored(classes.select("doc_id", "node", F.coalesce("joined", "label").alias("label")), "classes")
    groups = classes.groupBy("label").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    joined = join_counted(classes, stored(groups, "groups"), ["label"], "class_size")
    return joined.select("doc_id", "class_id", "class_size", "node")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_copies(docs).drop("node")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near copies, that of the smallest id."""
    found = find_near_copies(docs)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    digest = text_digest(F.coalesce("text", F.lit("")))
    return only_kept(docs, digest, kept.select("doc_id", F.col("node").alias("digest")))
