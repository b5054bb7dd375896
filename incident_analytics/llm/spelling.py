"""Groups the spelling variants of a collection's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Near words are found by pivotal grams.  The pairs of neighbouring letters (bigrams) of
all words are ordered by rarity; a word's prefix is its three rarest bigrams, and its
pivots are two of these that share no letter, chosen by dynamic programming for the
smallest number of words that have them.  One change can damage only one of the two
pivots.  So, of two near words, the one whose prefix ends earlier in the order has a
pivot in the other word's prefix.

A bigram alone would bring together too many words.  One change also leaves two thirds of
a word as they are, so these letters are part of the join key, and the two places of the
bigram must lie within one letter of each other.  Both rules hold for every near pair,
so none is lost; all pairs found are verified.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.checksums import crc32_spans, moved
from incident_analytics.llm.tables import stored
from incident_analytics.llm.words import ASCII_LETTERS, Words, text_slices

LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
#: One word in this many loses a letter before it is counted.
MISSPELT_ONE_IN = 97

#: First byte of the letters from U+00C0 to U+00FF in UTF-8.
_LATIN_LEAD = 0xC3


def _counted(doc_id: list, texts: pa.Array) -> tuple[list[str], list[int]]:
    """The words of some texts with their numbers of occurrences."""
    words = Words(texts, ASCII_LETTERS, lower=True, lead=_LATIN_LEAD)
    if not len(words.starts):
        return [], []
    _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    length = letters[ends] - letters[starts]

    ids = [f"{'' if i is None else i}:".encode() for i in doc_id]
    ends_of_ids = np.cumsum([len(i) for i in ids])
    id_bytes = np.frombuffer(b"".join(ids), np.uint8)
    id_crc = crc32_spans(id_bytes, np.concatenate([[0], ends_of_ids[:-1]]), ends_of_ids)
    crc = moved(np.repeat(id_crc, words.counts), (ends - starts)[which])
    crc ^= crc32_spans(words.data, starts, ends)[which]

    misspelt = crc % MISSPELT_ONE_IN == 0
    times = np.bincount(which[~misspelt], minlength=len(first))
    kept = np.flatnonzero((length >= LEAST_LETTERS) & (times > 0))
    data = words.data.tobytes()
    found = Counter({data[starts[i] : ends[i]].decode(): int(times[i]) for i in kept})
    for h, i in zip(crc[misspelt].tolist(), which[misspelt].tolist()):
        if length[i] > LEAST_LETTERS:
            word = data[starts[i] : ends[i]].decode()
            at = h % len(word)
            found[word[:at] + word[at + 1 :]] += 1
    return list(found), list(found.values())


def count_words(docs: DataFrame) -> DataFrame:
    """The words (word, n) of all texts (doc_id, text) with five letters or more that
    occur three times or more.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are put in lower
    case.  To test the grouping, a known share of the occurrences is misspelt:
    where 97 divides the CRC-32 of the id and the word, one letter is left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0).to_pylist(), 0
            for texts in text_slices(batch.column(1)):
                words, times = _counted(ids[done : done + len(texts)], texts)
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array(times, pa.int64())], ["word", "n"]
                )

    found = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


def _bigrams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def bigram_counts(words: DataFrame) -> dict[str, int]:
    """How often each bigram occurs in the distinct words.  Their number is bounded by
    the alphabet: the square of its 90 letters."""

    def count(columns: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in columns:
            for word in batch.column(0).to_pylist():
                seen.update(_bigrams(word))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["bigram", "n"]
        )

    found = words.select("word").mapInArrow(count, "bigram string, n long")
    return dict(map(tuple, found.groupBy("bigram").agg(F.sum("n")).collect()))


def pivots(prefix: list[tuple[int, int]]) -> set[tuple[int, int]]:
    """Two of the bigrams (rank, place) that share no letter, of the smallest summed rank.

    Goes through them by place and keeps the best one that ended before."""
    best, before, waiting = None, None, []
    for rank, place in sorted(prefix, key=lambda g: g[1]):
        while waiting and waiting[0][1] <= place - 2:
            earlier = waiting.pop(0)
            before = min(before or earlier, earlier)
        if before and (best is None or before[0] + rank < best[0]):
            best = before[0] + rank, before, (rank, place)
        waiting.append((rank, place))
    return set(best[1:])


def index_entries(word: str, rank: dict[str, int]) -> Iterator[tuple[str, int, int, bool, bool]]:
    """The entries (key, place, last, pivot, longer) under which a word can meet near words.

    ``key`` is a bigram of the prefix with two undamaged thirds of the word.  The thirds are
    those of the shorter word of a pair, which has as many letters as this one or
    one less (``longer``).  ``last`` is the rank of the last bigram of the prefix."""
    ranked = sorted((rank[g], i) for i, g in enumerate(_bigrams(word)))
    last = ranked[2][0]
    chosen = pivots(ranked[:3])
    undamaged = []
    for shorter in (len(word), len(word) - 1):
        cuts = [0, shorter // 3, 2 * shorter // 3, shorter]
        for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
            rest = word[len(word) - shorter + end :]
            undamaged.append((f"{shorter}.{i}{word[:start]}_{rest}", shorter < len(word)))
    for r, place in ranked:
        if r > last:
            break
        for letters, longer in undamaged:
            yield word[place : place + 2] + letters, place, last, (r, place) in chosen, longer


def _index(words: DataFrame) -> DataFrame:
    """All index entries of the ``words`` (word, n)."""
    order = sorted(bigram_counts(words).items(), key=lambda g: (g[1], g[0]))
    shared = words.sparkSession.sparkContext.broadcast({g: i for i, (g, _) in enumerate(order)})
    names = ["word", "n", "key", "place", "last", "pivot", "longer"]
    types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_()]

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = shared.value
        for batch in batches:
            rows = [
                (word, n, *entry)
                for word, n in zip(*(c.to_pylist() for c in batch.columns))
                for entry in index_entries(word, rank)
            ]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "word string, n long, key string, place int, last int, pivot boolean, longer boolean"
    return words.select("word", "n").mapInArrow(enter, schema).withColumn("key", F.xxhash64("key"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words once in either direction: word, n, other, other_n."""
    entries = stored(_index(words), "word-index")
    a = entries.where("pivot").select("key", *(F.col(c).alias(f"a_{c}") for c in entries.columns if c != "key"))
    b = entries.select("key", *(F.col(c).alias(f"b_{c}") for c in entries.columns if c != "key"))
    possible = (
        (F.col("a_word") != F.col("b_word"))
        & (F.col("a_last") <= F.col("b_last"))
        & (F.abs(F.col("a_place") - F.col("b_place")) <= 1)
        & ~(F.col("a_longer") & F.col("b_longer"))
        & (F.levenshtein("a_word", "b_word", 1) == 1)
    )
    pairs = a.join(b, "key").where(possible).select("a_word", "a_n", "b_word", "b_n")
    names = ["word", "n", "other", "other_n"]
    turned = pairs.select("b_word", "b_n", "a_word", "a_n")
    return pairs.toDF(*names).union(turned.toDF(*names)).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each of the ``forms`` (word, form): the last word of its chain.

    Each round replaces a word's target by that target's own, so the steps double."""
    current = forms.select("word", F.col("form").alias("root"))
    while True:
        current = stored(current, "roots")
        after = current.toDF("root", "after")
        if current.join(after, "root", "left_semi").isEmpty():
            return current
        moved_on = current.join(after, "root", "left")
        current = moved_on.select("word", F.coalesce("after", "root").alias("root"))


def group_spellings(docs: DataFrame) -> DataFrame:
    """One row per word of ``docs`` (doc_id, text), as ``count_words`` finds them.

    ``n_near`` is the number of near words.  ``form`` is the most frequent near word
    (the first in code-point order of equally frequent ones) if it is at least twice as
    frequent as the word, with its count ``form_n``; else null.  ``root`` is where the
    forms lead in the end, the word itself if it has none.  Null texts have no words, and
    a repeated row counts again.
    """
    words = stored(count_words(docs), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("order"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    frequent = -F.col("best.order") >= 2 * F.col("n")
    found = found.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"),
        F.when(frequent, -F.col("best.order")).alias("form_n"),
    )
    found = stored(found, "forms")
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups the spelling variants of all words in the documents."""
    return group_spellings(spark.read.parquet(f"{data_dir}/documents.parquet"))
