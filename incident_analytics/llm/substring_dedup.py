"""Removes passages that repeat anywhere earlier in the collection, by recompression.

A text is recompressed in rounds.  The first names runs of one repeated word; each
further round splits all names in two halves by a hash and names every pair of a
left name followed by a right one.  A name is a hash of what it stands for, so all
tasks give equal names to equal text, whatever surrounds it, and need not agree on
them first.

Every window of ``WINDOW`` words is filed under the highest symbol inside it that the
window's own words determine.  Neighbouring windows mostly share that symbol, so they
are stored together as one segment, about one for every nine words.  Then

1. segments that equal an earlier one consist of repeated windows only;
2. of the other segments, one whose symbol occurs in no other is new text;
3. the windows of the remaining few are compared one by one.

Copies within a slice of a task's texts are settled there, so a passage that very
many documents share sends one row per slice.  Texts are moved compressed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from incident_analytics.llm.tables import pack, stored, unpack
from incident_analytics.llm.words import NOT_SPACE, RangeHash, Words, mix, text_slices

WINDOW = 20
ROUNDS = 3
#: Text whose segments are compared within a task before any are moved.
SLICE_BYTES = 2 << 20

_C = np.uint64(0x9E3779B97F4A7C15)


def _before(values: np.ndarray) -> np.ndarray:
    """Each value's predecessor; the first is its own."""
    return np.concatenate([values[:1], values[:-1]])


def _after(values: np.ndarray) -> np.ndarray:
    """Each value's successor; the last is its own."""
    return np.concatenate([values[1:], values[-1:]])


def recompress(words: Words) -> tuple[np.ndarray, ...]:
    """The symbols of some texts after all rounds: name, number of words, and the
    first word and the word after the last that determine the symbol.  These lie
    outside the text where the symbol depends on the text's edge."""
    size, hashes = len(words.hashes), words.hashes
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    starts = np.flatnonzero(
        (np.arange(size) == 0) | (hashes != _before(hashes)) | (text != _before(text))
    )
    ends = np.append(starts[1:], size)[: len(starts)]
    text, names = text[starts], mix(hashes[starts] + (ends - starts).astype(np.uint64))
    # The words before and after show that a run is whole.
    low, high = starts - 1, ends + 1
    for number in range(1, ROUNDS + 1):
        right = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        inner = np.append(text[1:] == text[:-1], False)[: len(text)]
        pair = inner & ~right & _after(right)
        second = np.append(False, pair[:-1])[: len(text)]
        # A symbol that stays alone depends on the neighbour that it could have joined.
        follows = np.append(False, inner[:-1])[: len(text)]
        low = np.where(right & follows & ~second, _before(low), low)
        high = np.where(pair | (~right & inner), _after(high), high)
        names = np.where(pair, mix(names * _C + _after(names)), names)
        ends = np.where(pair, _after(ends), ends)
        names, starts, ends, low, high, text = (
            x[~second] for x in (names, starts, ends, low, high, text)
        )
    return names, ends - starts, low, high


def _least(rank: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The least of ``rank[first : first + count]``; -1 where ``count`` is not positive.

    A range is covered by two overlapping ones whose length is a power of two."""
    out, reach = np.full(len(first), -1), 1
    while (count >= reach).any():
        mine = np.flatnonzero((count >= reach) & (count < 2 * reach))
        left = first[mine]
        out[mine] = np.minimum(rank[left], rank[left + count[mine] - reach])
        rank = np.minimum(rank, np.concatenate([rank[reach:], rank[-reach:]])[: len(rank)])
        reach *= 2
    return out


class Segments:
    """Runs of neighbouring windows filed under one symbol: ``text``, first word
    ``start``, number of ``windows``, the symbol's ``name``, and the hash ``content``
    of all words of the run.  A window that determines no symbol is filed under the
    word with the least hash."""

    def __init__(self, words: Words):
        names, sizes, low, high = recompress(words)
        start, text = words.windows(WINDOW)
        first = np.searchsorted(low, start)
        count = np.searchsorted(high, start + WINDOW, "right") - first
        # Longer symbols come first.
        order = np.lexsort((names, -sizes))
        rank = np.empty(len(names), np.int64)
        rank[order] = np.arange(len(names))
        symbol = _least(rank, first, count)
        bare = np.flatnonzero(symbol < 0)
        by_word = np.argsort(words.hashes, kind="stable")
        rank = np.empty(len(by_word), np.int64)
        rank[by_word] = np.arange(len(by_word))
        symbol[bare] = -1 - _least(rank, start[bare], np.full(len(bare), WINDOW))

        new = (symbol != _before(symbol)) | (text != _before(text))
        new[:1] = True
        at = np.flatnonzero(new)
        self.text, self.start, symbol = text[at], start[at], symbol[at]
        self.windows = np.diff(np.append(at, len(start)))
        self.content = RangeHash(words.hashes)(self.start, self.start + self.windows + WINDOW - 1)
        self.name = np.empty(len(at), np.uint64)
        self.name[symbol >= 0] = names[order[symbol[symbol >= 0]]]
        self.name[symbol < 0] = words.hashes[by_word[-1 - symbol[symbol < 0]]]


_FOUND = "content long, name long, doc long, start int, windows int, copy boolean"


def _found(content, name, doc, start, windows) -> pa.RecordBatch:
    """Rows of one slice; ``copy`` marks those that equal an earlier row of the slice.
    Copies need no comparison and get a content of their own, to spread them."""
    order = np.lexsort((start, doc, content))
    content, name, doc, start, windows = (x[order] for x in (content, name, doc, start, windows))
    first = np.flatnonzero(np.append(True, content[1:] != content[:-1])[: len(content)])
    first = np.repeat(first, np.diff(np.append(first, len(content))))
    copy = (doc != doc[first]) | (start != start[first])
    content = np.where(copy, mix(content + doc.astype(np.uint64) * _C + start.astype(np.uint64)), content)
    return pa.RecordBatch.from_pydict(
        {
            "content": content.view(np.int64),
            "name": name.view(np.int64),
            "doc": doc,
            "start": start.astype(np.int32),
            "windows": windows.astype(np.int32),
            "copy": copy,
        }
    )


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of rows (doc, text)."""
    for batch in batches:
        done, docs = 0, batch.column(0).to_numpy()
        for texts in text_slices(batch.column(1), SLICE_BYTES):
            words = Words(texts, NOT_SPACE)
            s = Segments(words)
            begin = s.start - words.first[s.text]
            yield _found(s.content, s.name, docs[done : done + len(texts)][s.text], begin, s.windows)
            done += len(texts)


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of some segments as rows of their own, from rows (doc, packed
    text, starts, windows)."""
    for batch in batches:
        for i in range(batch.num_rows):
            doc, text, starts, windows = (batch.column(c)[i] for c in range(4))
            words = Words(pa.array([unpack(text.as_py())], pa.large_string()), NOT_SPACE)
            starts, windows = (x.values.to_numpy().astype(np.int64) for x in (starts, windows))
            within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            start = np.unique(np.repeat(starts, windows) + within)
            start = start[start + WINDOW <= len(words.hashes)]
            content = RangeHash(words.hashes)(start, start + WINDOW)
            one = np.ones(len(start), np.int64)
            yield _found(content, content, one * doc.as_py(), start, one)


_KEPT = "struct<n_words: long, n_removed: long, text: string>"


def _keep_words(packed: pa.Array, starts: pa.Array, windows: pa.Array) -> pa.Array:
    """The words outside the given runs of windows, joined by one blank."""
    out = []
    for text, first, many in zip(packed, starts, windows, strict=True):
        words = Words(pa.array([unpack(text.as_py())], pa.large_string()), NOT_SPACE)
        size = len(words.hashes)
        change = np.zeros(size + 1, np.int64)
        if first.is_valid:
            start = np.minimum(first.values.to_numpy(), size)
            np.add.at(change, start, 1)
            np.add.at(change, np.minimum(start + many.values.to_numpy() + WINDOW - 1, size), -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        data = words.data.tobytes()
        pairs = zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)
        left = b" ".join([data[a:b] for a, b in pairs]).decode()
        out.append({"n_words": size, "n_removed": size - len(kept), "text": left})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())]))


def _repeated(found: DataFrame) -> DataFrame:
    """``found`` with ``repeated``: whether an equal row begins earlier.

    There is one row per slice of texts and content at most, besides the copies."""
    order = W.partitionBy("content").orderBy("doc", "start")
    later = F.col("copy") | (F.rank().over(order) > 1)
    return found.select("name", "doc", "start", "windows", later.alias("repeated"))


def _by_doc(found: DataFrame) -> DataFrame:
    return found.groupBy("doc").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document (doc_id, text) without repeated passages.

    One row per document: ``doc_id``, ``n_words``, ``n_removed`` and the kept words
    as ``text``.  Words are separated by white space.  A word goes if it lies in a
    run of 20 words that also begins earlier: in a document with a smaller id, or
    further up in the same one; all runs are judged on the given texts.  Null and
    empty texts have no words.  A null id counts as the largest.  Rows that share an
    id are one document: they do not repeat each other at the same place, and words
    go at the same places from all of them.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc")
    found = docs.select(doc, "text").mapInArrow(_segments, _FOUND)
    segments = stored(_repeated(found), "segments")

    new = segments.where("NOT repeated")
    shared = new.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    unclear = _by_doc(new.join(shared, "name"))
    packed = docs.select("doc_id", doc, pack("text").alias("packed"))
    windows = packed.join(unclear, "doc").select("doc", "packed", "starts", "windows")
    windows = _repeated(windows.mapInArrow(_single_windows, _FOUND))

    gone = _by_doc(segments.where("repeated").unionByName(windows.where("repeated")))
    keep = F.arrow_udf(_keep_words, _KEPT)("packed", "starts", "windows")
    kept = packed.join(gone, "doc", "left").select("doc_id", keep.alias("kept"))
    return kept.select("doc_id", "kept.*")


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many repeat an earlier passage, and a digest of
    the rest."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
