"""Finds benchmark passages in documents with Wu-Manber multi-pattern search.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern as a whole.  The search looks at the last
two words of the current position.  A shift table says how far the position can
move because no pattern has that pair of words any nearer to its end.  Where the
shift is zero, a table of suffix hashes selects the patterns that can end there,
and these are compared word by word.  The positions of all texts of a batch move
at once, as numpy arrays.

Documents are never shuffled: the patterns go to every task.  A benchmark with
more text than ``BLOCK_BYTES`` goes in several blocks, one pass over the documents
each, so that a task holds one bounded block at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.llm.tables import cut_lineage, unused_name
from incident_analytics.llm.words import ALPHANUMERIC, Words, over_text_slices

WINDOW = 10
#: Text of the benchmark items whose patterns are sent to the tasks together.
BLOCK_BYTES = 16 << 20

_HITS = "struct<n_words: long, n_hit: long, spans: array<int>, items: array<string>>"
_TABLE_BITS = 20
_LANE = 256


class Matcher:
    """Shift table and suffix buckets for patterns that all have ``size`` words."""

    def __init__(self, size: int, patterns: dict[tuple[int, ...], list[str]]):
        self.size = size
        self.block = min(2, size)
        self.items = list(patterns.values())
        self.words = np.array(list(patterns), np.uint64).reshape(len(patterns), size)
        self.shifts = np.full(1 << _TABLE_BITS, size - self.block + 1, np.uint16)
        for end in range(self.block, size + 1):
            keys = self._keys(self.words[:, end - self.block : end].ravel())
            np.minimum.at(self.shifts, keys[self.block - 1 :: self.block], size - end)
        suffixes = self._suffix(self.words.ravel())[size - 1 :: size]
        order = np.argsort(suffixes, kind="stable")
        self.words, self.suffixes = self.words[order], suffixes[order]
        self.items = [self.items[i] for i in order]

    def _keys(self, words: np.ndarray) -> np.ndarray:
        """Shift table slot of the block that ends at each word."""
        keys = words * np.uint64(0x9E3779B97F4A7C15)
        if self.block == 2:
            keys[1:] += words[:-1]
        return (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def _suffix(self, words: np.ndarray) -> np.ndarray:
        """Hash of the last words (up to four) that end at each word."""
        out = words.copy()
        for back in range(1, min(4, self.size)):
            out[back:] = out[back:] * np.uint64(0xD6E8FEB86659FD93) + words[:-back]
        return out

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start word and pattern number of every occurrence in texts whose words
        are ``words[first[i]:first[i + 1]]``."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends = np.maximum(np.diff(first) - self.size + 1, 0)
        lanes = -(-ends // _LANE)
        if not lanes.sum() or not len(self.words):
            return nothing
        text = np.repeat(np.arange(len(ends)), lanes)
        nth = np.arange(len(text)) - (np.cumsum(lanes) - lanes)[text]
        position = first[text] + self.size - 1 + nth * _LANE
        stop = np.minimum(position + _LANE, first[text + 1])
        keys, found = self._keys(words), []
        while len(position):
            shift = self.shifts[keys[position]]
            found.append(position[shift == 0])
            position = position + np.maximum(shift, 1)
            going = position < stop
            position, stop = position[going], stop[going]
        at = np.concatenate(found)
        suffix = self._suffix(words)[at]
        low = np.searchsorted(self.suffixes, suffix, "left")
        many = np.searchsorted(self.suffixes, suffix, "right") - low
        at, low = np.repeat(at, many), np.repeat(low, many)
        pattern = low + np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
        start = at - self.size + 1
        for i in range(self.size):
            same = words[start + i] == self.words[pattern, i]
            start, pattern = start[same], pattern[same]
        return start, pattern


def matchers(items: list[tuple[str | None, str | None]], window: int) -> list[Matcher]:
    """One matcher for each pattern length among the (id, text) ``items``.  Patterns of
    an item without an id are searched for, but name no item."""
    patterns: dict[int, dict[tuple[int, ...], list[str]]] = defaultdict(dict)
    words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
    hashes = words.hashes.tolist()
    for (name, _), a, b in zip(items, words.first[:-1], words.first[1:], strict=True):
        size = min(window, b - a)
        for start in range(a, b - size + 1) if size else ():
            names = patterns[size].setdefault(tuple(hashes[start : start + size]), [])
            if name is not None and name not in names[-1:]:
                names.append(name)
    return [Matcher(size, found) for size, found in patterns.items()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """Benchmark items in blocks of about ``BLOCK_BYTES`` of text."""
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    for row in items.toLocalIterator():
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0], row[1]))
        size += len(row[1] or "")
    yield block


def _covered(spans: np.ndarray) -> int:
    """Number of words inside any of the (start, end) ``spans``."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(np.concatenate([[0], spans[:, 1]]))
    return int(np.maximum(spans[:, 1] - np.maximum(spans[:, 0], reach[:-1]), 0).sum())


def _hits_of(block) -> F.Column:
    """A column function from texts to the occurrences of one block's patterns."""

    def each(texts: pa.Array) -> pa.Array:
        words = Words(texts, ALPHANUMERIC, lower=True)
        spans: list[list[int]] = [[] for _ in texts]
        items: list[list[str]] = [[] for _ in texts]
        n_hit = np.zeros(len(texts), np.int64)
        found = [
            (start, start + matcher.size, [matcher.items[p] for p in pattern])
            for matcher in block.value
            for start, pattern in [matcher.search(words.hashes, words.first)]
        ]
        start, end = (np.concatenate([f[i] for f in found] or [[]]).astype(np.int64) for i in (0, 1))
        names = [n for f in found for n in f[2]]
        owner = np.searchsorted(words.first, start, "right") - 1
        order = np.argsort(owner, kind="stable")
        rows, cuts = np.unique(owner[order], return_index=True)
        for row, mine in zip(rows, np.split(order, cuts[1:]), strict=False):
            pairs = np.stack([start[mine], end[mine]], 1) - words.first[row]
            spans[row], n_hit[row] = pairs.ravel().tolist(), _covered(pairs)
            items[row] = sorted({name for i in mine for name in names[i]})
        return pa.StructArray.from_arrays(
            [
                pa.array(words.counts, pa.int64()),
                pa.array(n_hit, pa.int64()),
                pa.array(spans, pa.list_(pa.int32())),
                pa.array(items, pa.list_(pa.string())),
            ],
            ["n_words", "n_hit", "spans", "items"],
        )

    @F.arrow_udf(_HITS)
    def hits(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return over_text_slices(texts, each)

    return hits


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, into: str, window: int = WINDOW
) -> DataFrame:
    """``docs`` with a column ``into`` that tells which benchmark passages each text holds.

    The column has ``n_words``; ``n_hit``, the words inside any occurrence;
    ``spans``, flat pairs of first word and word after the last of every occurrence;
    and ``items``, the distinct item ids in string order.  Texts are compared by
    their words of letters and digits, A-Z as a-z.  A null or empty text has no
    words and no hits, and so has every text if the benchmark is empty.  Null and
    repeated items are allowed; items without an id count in all but ``items``.
    """
    context = docs.sparkSession.sparkContext
    blocks = _blocks(benchmark)
    out = docs.withColumn(into, _hits_of(context.broadcast(matchers(next(blocks), window)))("text"))
    for block in blocks:
        more = unused_name(out, "more")
        hits = _hits_of(context.broadcast(matchers(block, window)))("text")
        out = cut_lineage(out).withColumn(more, hits)
        spans = F.concat(f"{into}.spans", f"{more}.spans")
        out = out.withColumn(
            into,
            F.struct(
                F.col(f"{into}.n_words").alias("n_words"),
                _covered_words(spans).alias("n_hit"),
                spans.alias("spans"),
                F.array_sort(F.array_union(f"{into}.items", f"{more}.items")).alias("items"),
            ),
        ).drop(more)
    return out


@F.arrow_udf(T.LongType())
def _covered_words(spans: pa.Array) -> pa.Array:
    return pa.array([_covered(np.array(s, np.int64).reshape(-1, 2)) for s in spans.to_pylist()])


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, the number of
    items found and a digest of their ids, and whether it is contaminated."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_passages(docs, benchmark, "hits").select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    hits = unused_name(docs, "benchmark_hits")
    found = find_benchmark_passages(docs, benchmark, hits, window)
    return found.where(F.col(f"{hits}.n_hit") == 0).drop(hits)
