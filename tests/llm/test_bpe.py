"""Encoding equals the tiktoken library; decoding gives the bytes back."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.bpe import SPLIT_PATTERN, ByteBpe, decoded, default_ranks, with_token_ids

BPE = ByteBpe(default_ranks())
EXPECTED = tiktoken.Encoding("expected", pat_str=SPLIT_PATTERN, mergeable_ranks=BPE.ranks, special_tokens={})


def same(text: str) -> None:
    ids = BPE.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == EXPECTED.encode_ordinary(text)
    assert BPE.decode(ids) == text.encode()


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'aehinrst1,.é"), st.characters(exclude_categories=["Cs", "Cn"]))))
def test_any_text(text):
    same(text)


@pytest.mark.parametrize("text", [
    "", " ", "  a  b ", "a" * 5000, " " * 3000 + "x", "é" * 999, "<|endoftext|> isn't special",
    "un" * 700 + "believable" * 50, "\x1c\x85　 x", "!" * 4097, "0123456789" * 300,
])
def test_odd_texts(text):
    same(text)


def test_stored_documents(sf001):
    for text in pq.read_table(os.path.join(sf001, "documents.parquet"))["text"].to_pylist():
        same(text)


def test_columns(docs):
    rows = with_token_ids(docs("Hello world", None, ""), into="n_chars").withColumn("back", decoded("n_chars")).orderBy("doc_id").collect()
    assert [bytes(r.back) for r in rows] == [b"Hello world", b"", b""]
    assert [len(r.n_chars) for r in rows] == [8, 0, 0]
