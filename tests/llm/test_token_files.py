"""Packed token files: exact round trips, and the same ids as the tokenizers library. Texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.config import new_run_dir
from shelfline.llm import token_files as T
from tests.conftest import data_dir

TOKENIZER = Tokenizer.from_str(T.default_tokenizer())
TOKENIZER.encode_special_tokens = True
ENCODER = T.WordEncoder(T.default_tokenizer())


def expected(text: str) -> list[int]:
    return TOKENIZER.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 50_000), st.integers(-2**40, 2**40)), max_size=300))
def test_pack(values):
    array = np.array(values, np.int64)
    packed = T.pack(array)
    back, end = T.unpack(memoryview(packed), 0, len(values))
    assert back.tolist() == values and end == len(packed)


def test_exceptions_are_few():
    values = np.full(T.BLOCK, 7)
    values[[5, 4000]] = 10**12
    assert len(T.pack(values)) < 60 and T.unpack(memoryview(T.pack(values)), 0, T.BLOCK)[0].tolist() == values.tolist()


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t\r'sSİΣ́  \x1c<|>"), st.characters(exclude_categories=["Cs", "Cn"]))))
def test_words_encode_alike(text):
    assert np.frombuffer(ENCODER.encode([text])[0], "<u4").tolist() == expected(text)


def test_stored_texts_encode_alike():
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "documents.parquet"), columns=["text"])
    texts = [t or "" for t in table["text"].to_pylist()]
    found = ENCODER.encode(texts)
    assert all(np.frombuffer(f, "<u4").tolist() == expected(t) for f, t in zip(found, texts))


@pytest.mark.parametrize("files", [1, 5])
def test_documents(spark, docs, files):
    spark.conf.set("spark.sql.shuffle.partitions", str(files))
    texts = ["", None, "# # #", "Über <|endoftext|> all", "word " * 5000, "a\nb", "same", "same", *(f"text {i} " * (i % 40) for i in range(300))]
    table = docs(*texts).withColumn("token_ids", F.lit("a column of the same name"))
    path = new_run_dir(spark, "tokens")
    T.write_token_files(table.repartition(3), path)
    got = T.read_token_files(spark, path).orderBy("doc_id").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    at = 0
    for i, (row, text) in enumerate(zip(got, texts, strict=True)):
        assert (row.doc_id, row.start) == (i, at)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == [*expected(text or ""), 2]
        at += len(row.token_ids) // 4


def test_repeated_and_missing_ids(spark, docs):
    table = docs("b", "c", "a").withColumn("doc_id", F.when(F.col("text") != "c", 7))
    path = new_run_dir(spark, "tokens")
    T.write_token_files(table, path)
    got = T.read_token_files(spark, path).orderBy("start").collect()
    assert [(r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) for r in got] == [
        (None, 0, [*expected("c"), 2]), (7, 2, [*expected("a"), 2]), (7, 4, [*expected("b"), 2])]
    empty = new_run_dir(spark, "tokens")
    T.write_token_files(table.limit(0), empty)
    assert T.read_token_files(spark, empty).count() == 0
