import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from incident_analytics.llm import token_files
from incident_analytics.llm.byte_bpe import vocabulary_folder
from incident_analytics.llm.token_files import (
    Code,
    code_lengths,
    read_token_files,
    token_files_job,
    token_positions,
    write_token_files,
)
from incident_analytics.session import fresh_folder

PATH = os.path.join(vocabulary_folder(), "byte_bpe_50k.json")


def expected(docs):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    start, out = 0, []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_codes_round_trip_and_respect_the_limit():
    random = np.random.default_rng(1)
    for counts in ([5], [0, 3], [1, 1, 1], 2 ** np.arange(40), random.integers(0, 9, 60_000)):
        counts = np.asarray(counts)
        lengths = code_lengths(counts)
        assert lengths.max() <= 16 and ((lengths > 0) == (counts > 0)).all()
        assert sum(0.5 ** lengths[lengths > 0]) <= 1
        code, used = Code(lengths), np.flatnonzero(counts)
        for size in (1, 255, 256, 257, 5000):
            ids = random.choice(used, size)
            assert (code.decode(*code.encode(ids), size) == ids).all()


def test_large_vocabularies_round_trip():
    random = np.random.default_rng(2)
    counts = random.zipf(1.3, 100_000).clip(max=1 << 40)
    code = Code(code_lengths(counts))
    ids = np.concatenate([random.permutation(100_000), random.integers(0, 50, 1000)])
    assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_rows_that_share_an_id_keep_their_own_start(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 20)
    docs = [(i % 3, "word " * i) for i in range(40)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    folder = fresh_folder(spark, "test-tokens")
    write_token_files(table, PATH, folder, 3)
    rows = sorted(token_positions(read_token_files(spark, folder)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(d for d, _ in docs)
    # The starts follow the order in which the documents lie in the files.
    assert [(r.part, r.place) for r in rows] == sorted((r.part, r.place) for r in rows)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]


def test_small_rows_match_the_library(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 50)
    docs = [(9, "größe's <|endoftext|> 12"), (2, None), (5, ""), (7, " a\n\n b"), (1, "x y " * 30_000), (None, "last")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS part")
    folder = fresh_folder(spark, "test-tokens")
    write_token_files(table, PATH, folder, 3)
    rows = token_positions(read_token_files(spark, folder)).collect()
    got = sorted((r.start, r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in rows)
    assert got == [(start, doc_id, n, crc) for doc_id, start, n, crc in expected(docs)]


def test_an_empty_table_gives_empty_files(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    folder = fresh_folder(spark, "test-tokens")
    write_token_files(table, PATH, folder, 2)
    assert read_token_files(spark, folder).count() == 0


def test_stored_documents_match_the_library(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    got = sorted(tuple(r) for r in token_files_job(spark, small_dir).collect())
    assert got == expected([tuple(r) for r in docs])
