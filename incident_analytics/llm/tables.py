"""Small helpers for the tables that the text jobs read and write."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.session import checkpoint_root, fresh_folder


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``table`` has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def cut_lineage(table: DataFrame) -> DataFrame:
    """``table`` written to the shared checkpoint folder and read from there, so
    that later steps, and tasks repeated after a lost executor, start from files."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written as Parquet to a new folder below the shared checkpoint
    folder and read back; columns that a later step leaves out are not read."""
    folder = fresh_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def join_counted(rows: DataFrame, keyed: DataFrame, keys: list[str], count: str) -> DataFrame:
    """``rows`` with the columns of ``keyed``, which has one row for each of the ``keys`` and
    the ``count`` of rows that have it.  Rows without a match are left out.

    The rows of a key that over a thousandth of all rows have stay where they are: there
    are fewer than a thousand such keys, so these are broadcast.  All others are shuffled.
    Both tables are read twice and must be stored.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    often = F.col(count) > max(total / 1000, 1)
    frequent = F.broadcast(keyed.where(often))
    spread = rows.join(frequent.select(*keys), keys, "left_anti").join(keyed.where(~often), keys)
    return rows.join(frequent, keys).unionByName(spread)


def only_kept(docs: DataFrame, digest: F.Column, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``digest`` are in ``kept`` (doc_id,
    digest); of rows that repeat both, one.

    The id is part of the join, so the copies of one text are spread over all tasks.
    """
    name, key = unused_name(docs, "digest"), unused_name(docs, "id_text")
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    kept = kept.select(F.col("digest").alias(name), id_text.alias(key)).distinct()
    rows = docs.withColumns({name: digest, key: id_text}).join(kept, [name, key])
    return rows.dropDuplicates([name, key]).select(*docs.columns)


@F.arrow_udf(T.BinaryType())
def pack(texts: pa.Array) -> pa.Array:
    """Texts compressed for a shuffle, to half the size that Spark's own codec gives;
    null counts as empty."""
    compress = zstandard.ZstdCompressor(3).compress
    return pa.array([compress((t or "").encode()) for t in texts.to_pylist()], pa.binary())


def unpack(packed: bytes) -> str:
    return zstandard.ZstdDecompressor().decompress(packed).decode()
