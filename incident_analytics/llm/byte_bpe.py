"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

A text is split into words by the pattern that byte-level vocabularies are made
with, and a word's ids depend on the word alone.  So a task splits its texts as
arrays of bytes, merges each distinct word once, and keeps the ids of the words it
has met.  Nothing is shuffled, and each text is encoded whole.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.words import hash_spans, text_bytes, text_slices

#: How byte-level BPE vocabularies split a text into words.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Distinct words whose ids a task keeps; beyond that it starts again.
MAX_KEPT_WORDS = 2_000_000

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTIONS = (b"s", b"t", b"m", b"d", b"re", b"ve", b"ll")


@cache
def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))[0]
        if category in "LNZ":
            kinds[code] = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}[category]
    kinds[[9, 10, 11, 12, 13, 0x85]] = _SPACE
    return kinds


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """For each byte of UTF-8 text, the kind of the character it belongs to."""
    kinds = _character_kinds()
    out = kinds[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        first = data[lead].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for i in range(1, 4):
            more = size > i
            code[more] = (code[more] << 6) | (data[lead[more] + i] & 0x3F)
        for i in range(4):
            more = size > i
            out[lead[more] + i] = kinds[code[more]]
    return out


def split_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start of every word of the texts ``data[offsets[i]:offsets[i + 1]]``, as
    ``PATTERN`` splits them."""
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    kinds = _byte_kinds(data)
    text_start = np.zeros(size + 1, bool)
    text_start[offsets] = True
    run_start = text_start.copy()
    run_start[1:-1] |= kinds[1:] != kinds[:-1]
    starts = run_start.copy()

    # The last white-space character before other text stands alone or, if it is a
    # blank, begins the word that follows.
    after = np.flatnonzero(run_start[1:size] & ~text_start[1:size] & (kinds[:-1] == _SPACE)) + 1
    last = after - 1
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    starts[last] = True
    starts[after[data[after - 1] == 0x20]] = False

    # An apostrophe that begins a word takes a contraction's letters with it.
    mark = np.flatnonzero((data == 0x27) & starts[:size] & run_start[1:] & ~text_start[1:])
    for letters in _CONTRACTIONS if len(mark) else ():
        at = mark[mark + len(letters) < size]
        for i, letter in enumerate(letters, 1):
            at = at[(data[at + i] == letter) & ~text_start[at + i]]
        starts[at + 1] = False
        starts[at + 1 + len(letters)] = True
    return np.flatnonzero(starts[:size])


class WordEncoder:
    """Ids of texts, with the ids of the distinct words met so far.

    ``encode_words`` gives the ids of each of a list of words."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[list[int]]]):
        self.encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        found = self.encode_words(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for word in found for i in word), np.int32, sizes.sum())
        starts = np.cumsum(sizes) - sizes + len(self.ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin and end."""
        data, offsets = text_bytes(texts)
        starts = split_words(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes, first, place = np.unique(
            hash_spans(data, starts, ends), return_index=True, return_inverse=True
        )
        if len(self.hashes) > MAX_KEPT_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        if not known.all():
            new, whole = first[~known], data.tobytes()
            pairs = zip(starts[new].tolist(), ends[new].tolist(), strict=True)
            self._learn(hashes[~known], [whole[a:b] for a, b in pairs])
            at = np.searchsorted(self.hashes, hashes)
        at = at[place]
        sizes = self.sizes[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.starts[at] - before[:-1], sizes)]
        return ids, before[np.searchsorted(starts, offsets)]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: on each line a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _encode(words: WordEncoder, texts: pa.Array) -> pa.Array:
    sizes, ids = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
    for part in text_slices(texts):
        found, ends = words.encode(part)
        ids.append(found)
        sizes.append(np.diff(ends))
    ends = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))


def decode(ids: pa.Array, pieces: list[bytes]) -> pa.Array:
    """The bytes that each list of ids stands for; ``pieces`` has those of every id."""
    out = []
    for row in ids:
        known = row.values.to_numpy(zero_copy_only=False)
        out.append(b"".join(map(pieces.__getitem__, known.tolist())))
    return pa.array(out, pa.binary())


def coder(spark: SparkSession, ranks: dict[bytes, int]):
    """A column function from texts to their token ``ids`` and the ``bytes`` that these
    decode to.  Null counts as empty and gives no ids."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("struct<ids: array<int>, bytes: binary>")
    def code(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merges = tiktoken.Encoding(
            "ranks", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={}
        )
        words = WordEncoder(lambda new: [merges.encode_ordinary(w.decode()) for w in new])
        pieces = [b""] * (max(shared.value.values()) + 1)
        for piece, rank in shared.value.items():
            pieces[rank] = piece
        for texts in columns:
            ids = _encode(words, texts)
            yield pa.StructArray.from_arrays([ids, decode(ids, pieces)], ["ids", "bytes"])

    return code


def vocabulary_folder() -> str:
    """The folder of public vocabulary files that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


def byte_bpe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens and digests of its ids and decoded bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ranks = read_ranks(os.path.join(vocabulary_folder(), "byte_bpe_multi_50k.tiktoken"))
    tokens = docs.select("doc_id", coder(spark, ranks)("text").alias("code"))
    return tokens.select(
        "doc_id",
        F.size("code.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("code.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("code.bytes", 256).alias("decoded_sha256"),
    )
