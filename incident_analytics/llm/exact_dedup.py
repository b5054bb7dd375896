"""Exact deduplication of texts against a persistent index of digests.

The index is a Parquet table with one row per distinct text ever seen, bucketed
and sorted by the SHA-256 digest of the text without white space.  A new batch is
reduced to its digests, grouped, and matched with the index by sort-merge joins;
texts that the index lacks are appended.  Only digests and ids are shuffled.  Equal
texts are combined within each task first, so that a text with very many copies
costs one row per task; its copies then learn their group where they lie.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_analytics.llm.tables import join_counted, only_kept, stored
from incident_analytics.session import fresh_folder

#: White space that does not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Fewest buckets of an index, and the texts that one should hold.
BUCKETS = 64
BUCKET_TEXTS = 4_000_000


def bucket_count(texts: int) -> int:
    """Buckets of an index that will hold about this many ``texts``."""
    return max(BUCKETS, -(-texts // BUCKET_TEXTS))


class DigestIndex:
    """The index in ``folder``, which is created if it is new.

    ``buckets`` must be what the folder was created with; ``bucket_count`` gives it for
    the number of texts that the finished index will hold.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark = spark
        self.table = f"digest_index_{uuid.uuid4().hex}"
        location = folder.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{location}'"
        )
        self.buckets = int(buckets)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, texts: DataFrame) -> None:
        """Appends the rows (digest, keep_id) whose digest the index lacks.

        Repeating a batch, for example after a failure, appends nothing twice."""
        new = texts.hint("merge").join(self.read(), "digest", "left_anti")
        new = new.select("digest", "keep_id").repartition(self.buckets, "digest")
        new.write.insertInto(self.table)


def text_digest(text: F.Column) -> F.Column:
    """SHA-256, in lower-case hex, of the text without white space; null is empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """What becomes of each document of the new batch ``docs`` (doc_id, text).

    One row per document: ``doc_id``; ``keep_id``, the document that stays of all
    with the same text; ``group_size``, the copies in this batch; ``kept``; and
    ``text_sha256``.  A text that the index knows keeps the document it has there.
    Of equal new texts the longest stays (by characters, white space included),
    then the smallest id; an id that is null comes last.  Null and empty texts are
    equal.  Rows that repeat both the id and the text that stay are all ``kept``.
    """
    digests = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_digest(F.col("text")).alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("size"),
        ),
        "digests",
    )
    order = F.struct(-F.col("size"), F.isnull("doc_id"), F.col("doc_id").alias("id"))
    groups = digests.groupBy("digest").agg(
        F.min(order)["id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    index.add(groups)
    known = groups.select("digest", "group_size").hint("merge").join(index.read(), "digest")
    known = stored(known, "text-groups")
    return join_counted(digests, known, ["digest"], "group_size").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``docs`` with one document of each text, and none whose text the index keeps
    for another document.  Of rows that repeat both the id and the text, one stays."""
    kept = find_copies(docs, index).where("kept")
    return only_kept(docs, text_digest(F.col("text")), kept.select("doc_id", F.col("text_sha256").alias("digest")))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts, found by loading a new digest index."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    index = DigestIndex(spark, fresh_folder(spark, "digest-index"), bucket_count(docs.count()))
    return find_copies(docs, index)
