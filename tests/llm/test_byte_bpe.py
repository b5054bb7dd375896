import os

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from incident_analytics.llm.byte_bpe import (
    PATTERN,
    byte_bpe_job,
    coder,
    read_ranks,
    split_words,
    vocabulary_folder,
)
from incident_analytics.llm.words import text_bytes

ODD = [
    "It's  we'll 's ''s !'s don't'sabc 'really\n's  \n x",
    "a  b\n\nc \n d\t\te   ",
    "größe １２３ x²½ 　　y z    q",
    "😀😀 emoji's <|endoftext|>",
    "'",
    " '",
    "",
    None,
    "x" * 100_000,
]


def split(texts):
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    cuts = np.append(split_words(data, offsets), len(data))
    return [data[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])]


def test_words_are_those_of_the_pattern():
    assert split(ODD) == [w for t in ODD for w in regex.findall(PATTERN, t or "")]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab's trevml1 \n\t 　é!😀")), max_size=4))
def test_random_texts_split_as_the_pattern_does(texts):
    assert split(texts) == [w for t in texts for w in regex.findall(PATTERN, t)]


def test_ids_and_bytes_match_tiktoken(spark):
    ranks = read_ranks(os.path.join(vocabulary_folder(), "byte_bpe_multi_50k.tiktoken"))
    plain = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    docs = docs.withColumn("code", coder(spark, ranks)("text"))
    rows = docs.coalesce(1).select("text", "code.*").collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert r.ids == plain.encode_ordinary(r.text or "")
        assert bytes(r.bytes).decode() == (r.text or "")
    assert docs.limit(0).select("code.*").count() == 0


def test_stored_documents_round_trip(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id", "sha2(text, 256) AS digest")
    both = byte_bpe_job(spark, small_dir).join(docs, "doc_id")
    assert both.where("decoded_sha256 = digest AND n_tokens > 0").count() == docs.count()
