"""Token ids of a document collection as compact binary files.

The ids are written with one canonical Huffman code for the whole collection, made
from global counts and limited in length, so that one table decodes a symbol in one
step: 16 bits, and a few more for vocabularies of over 65,536 ids.  The files hold independent blocks of whole documents in the
order of their ids.  A block stores the bit offset of every 256th id; a reader starts
at all of these at once.

Format: the folder ``blocks`` has Parquet rows (part, first_row, docs, sizes,
checkpoints, bits), the folder ``code`` one row with the code length of each id.  A
block's ``first_row`` is the number of documents before it in its part.
Parquet is only the container, so that any file system that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incident_analytics.llm.byte_bpe import WordEncoder, vocabulary_folder
from incident_analytics.llm.tables import pack, stored, unpack
from incident_analytics.llm.words import text_slices
from incident_analytics.session import fresh_folder

#: Id that ends every document.
END = 0
#: Longest code of an ordinary vocabulary.
MAX_BITS = 16
CHECKPOINT_IDS = 256
#: A block is closed at this many ids.
BLOCK_IDS = 1 << 18

_RAW = "part int, first_row long, docs array<long>, sizes array<int>, ids binary"
_CODED = (
    "part int, first_row long, docs array<long>, sizes array<int>, "
    "checkpoints array<long>, bits binary"
)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1
    bytes stand for themselves, the others for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def word_encoder(path: str) -> WordEncoder:
    """Encodes texts by a byte-level BPE file of the tokenizers library; the names of
    special tokens are ordinary text."""
    model, letters = Tokenizer.from_file(path).model, _byte_letters()

    def encode(words: list[bytes]) -> list[list[int]]:
        return [[t.id for t in model.tokenize(w.decode("latin-1").translate(letters))] for w in words]

    return WordEncoder(encode)


def longest_code(symbols: int) -> int:
    """The limit for so many symbols: ``MAX_BITS``, or if these are too few, one bit more
    than codes of equal length need."""
    return MAX_BITS if symbols <= 1 << MAX_BITS else (symbols - 1).bit_length() + 1


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol in an optimal prefix code of limited length, by package-merge;
    0 for symbols that do not occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights, merged, single = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest_code(len(used))):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        single.append(order < len(weights))
    taken = 2 * len(used) - 2
    for leaves in reversed(single):
        alone = int(leaves[:taken].sum())
        lengths[used[:alone]] += 1
        taken = 2 * (taken - alone)
    return lengths


class Code:
    """The canonical code that follows from the lengths alone."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        self.lengths = lengths.astype(np.int64)
        self.bits = longest_code(len(used))
        sizes = np.int64(1) << (self.bits - self.lengths[order])
        begins = np.cumsum(sizes) - sizes
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = begins >> (self.bits - self.lengths[order])
        #: The symbol that begins with each sequence of ``bits`` bits.
        self.table = np.zeros(1 << self.bits, np.int32)
        self.table[: sizes.sum()] = np.repeat(order, sizes)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offsets of every ``CHECKPOINT_IDS``-th id, and the bits."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        cell, room = starts >> 6, 64 - (starts & 63) - sizes
        values, fits = self.codes[ids], room >= 0
        out = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
        here = np.where(
            fits,
            values << np.maximum(room, 0).astype(np.uint64),
            values >> np.maximum(-room, 0).astype(np.uint64),
        )
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        if len(ids):
            out[cell[first]] = np.bitwise_or.reduceat(here, first)
        # At most one code runs on into each cell.
        over = np.flatnonzero(~fits)
        out[cell[over] + 1] |= values[over] << (64 + room[over]).astype(np.uint64)
        return starts[::CHECKPOINT_IDS], out.astype(">u8").tobytes()

    def decode(self, checkpoints: np.ndarray, bits: bytes, count: int) -> np.ndarray:
        cells = np.frombuffer(bits, ">u8").astype(np.uint64)
        at = checkpoints.astype(np.int64)
        out = np.zeros((CHECKPOINT_IDS, len(at)), np.int32)
        last = len(cells) - 2
        for i in range(min(CHECKPOINT_IDS, count)):
            cell, shift = np.minimum(at >> 6, last), (at & 63).astype(np.uint64)
            both = cells[cell] << shift
            both |= (cells[cell + 1] >> np.uint64(1)) >> (np.uint64(63) - shift)
            out[i] = self.table[(both >> np.uint64(64 - self.bits)).astype(np.int64)]
            at = at + self.lengths[out[i]]
        return out.T.ravel()[:count]


def _blocks_of_ids(path: str):
    """Task function: rows (part, doc_id, packed text) in order, to blocks of raw ids."""

    def block(part: int, first: int, docs: list, sizes: list, ids: list) -> pa.RecordBatch:
        raw = zstandard.ZstdCompressor(1).compress(np.concatenate(ids).astype(np.uint32).tobytes())
        row = {"part": part, "first_row": first, "docs": docs, "sizes": sizes, "ids": raw}
        return pa.RecordBatch.from_pylist([row], _arrow_schema("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(path)
        part, first, docs, sizes, ids, total = None, 0, [], [], [], 0
        for batch in batches:
            names, parts = batch.column(1).to_pylist(), batch.column(0).to_pylist()
            texts, done = pa.array(map(unpack, batch.column(2).to_pylist()), pa.large_string()), 0
            for piece in text_slices(texts):
                found, ends = words.encode(piece)
                for i in range(len(piece)):
                    if docs and (total >= BLOCK_IDS or parts[done] != part):
                        yield block(part, first, docs, sizes, ids)
                        first = first + len(docs) if parts[done] == part else 0
                        docs, sizes, ids, total = [], [], [], 0
                    part = parts[done]
                    own = np.append(found[ends[i] : ends[i + 1]], END)
                    docs.append(names[done])
                    sizes.append(len(own))
                    ids.append(own)
                    total += len(own)
                    done += 1
        if docs:
            yield block(part, first, docs, sizes, ids)

    return run


def _arrow_schema(*last: str) -> pa.Schema:
    kinds = {"ids": pa.binary(), "bits": pa.binary(), "checkpoints": pa.list_(pa.int64())}
    return pa.schema(
        [
            ("part", pa.int32()),
            ("first_row", pa.int64()),
            ("docs", pa.list_(pa.int64())),
            ("sizes", pa.list_(pa.int32())),
            *((name, kinds[name]) for name in last),
        ]
    )


def _raw_ids(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_py()), np.uint32)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for packed in batch.column(0):
            more = np.bincount(_raw_ids(packed), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
    ids = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"id": ids, "n": counts[ids]})


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, partitions: int) -> None:
    """Writes the ids of ``docs`` (doc_id, text), encoded by the file ``tokenizer``, to
    ``folder``, in the order of ``doc_id`` and with ``END`` after each document.

    Null and empty texts have the end id alone.  A null ``doc_id`` comes last; rows
    that share an id stand side by side.  ``partitions`` is the number of files.
    """
    spark = docs.sparkSession
    shares = [i / partitions for i in range(1, partitions)]
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    found = ids.approxQuantile("doc_id", shares, 0.2 / partitions) if shares else []
    bounds = np.array(sorted({int(b) for b in found}), np.int64)

    @F.arrow_udf("int")
    def part_of(doc_ids: pa.Array) -> pa.Array:
        known = doc_ids.fill_null((1 << 63) - 1).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, known), pa.int32())

    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(part_of(doc_id).alias("part"), doc_id.alias("doc_id"), pack("text").alias("text"))
    rows = rows.repartitionById(partitions, F.col("part"))
    rows = rows.sortWithinPartitions("part", F.col("doc_id").asc_nulls_last())
    blocks = stored(rows.mapInArrow(_blocks_of_ids(tokenizer), _RAW), "token-ids")

    found = blocks.select("ids").mapInArrow(_count_ids, "id long, n long")
    totals = found.groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in totals), default=0) + 1, np.int64)
    for r in totals:
        counts[r.id] = r.n
    lengths = code_lengths(counts)
    shared = spark.sparkContext.broadcast(Code(lengths))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [shared.value.encode(_raw_ids(ids)) for ids in batch.column(4)]
            columns = [
                *batch.columns[:4],
                pa.array([c for c, _ in coded], pa.list_(pa.int64())),
                pa.array([b for _, b in coded], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=_arrow_schema("checkpoints", "bits"))

    table = spark.createDataFrame([(lengths.tolist(),)], "lengths array<int>")
    table.write.parquet(f"{folder}/code")
    blocks.mapInArrow(code, _CODED).write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in ``folder``: part, place in the part (from 0), doc_id, n_tokens, and
    their ids as bytes, little-endian unsigned 32-bit integers."""
    lengths = spark.read.parquet(f"{folder}/code").head()[0]
    shared = spark.sparkContext.broadcast(Code(np.array(lengths, np.uint8)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, first, docs, sizes, checkpoints, bits = (batch.column(c)[i] for c in range(6))
                ends = np.cumsum(sizes.values.to_numpy())
                at = checkpoints.values.to_numpy()
                ids = shared.value.decode(at, bits.as_py(), int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array([part.as_py()] * len(ends), pa.int32()),
                        "place": np.arange(len(ends)) + first.as_py(),
                        "doc_id": docs.values,
                        "n_tokens": pa.array(np.diff(ends, prepend=0), pa.int64()),
                        "ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                    }
                )

    blocks = spark.read.parquet(f"{folder}/blocks")
    return blocks.select("part", "first_row", "docs", "sizes", "checkpoints", "bits").mapInArrow(
        read, "part int, place long, doc_id long, n_tokens long, ids binary"
    )


def token_positions(tokens: DataFrame) -> DataFrame:
    """Adds ``start``, the number of ids of all documents before, to rows of (part,
    place, n_tokens); there is one part for each file."""
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = W.partitionBy("part").orderBy("place")
    inside = inside.rowsBetween(W.unboundedPreceding, -1)
    own = F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return tokens.withColumn("start", own).join(parts, "part").withColumn("start", F.col("start") + F.col("offset"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every document's ids and reads the files back: each document's place,
    number of ids and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_folder(spark, "tokens")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_token_files(docs, os.path.join(vocabulary_folder(), "byte_bpe_50k.json"), folder, files)
    tokens = read_token_files(spark, folder)
    sums = stored(tokens.select("part", "place", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "checksums")
    return token_positions(sums).select("doc_id", "start", "n_tokens", "ids_crc32")
