"""Byte-level BPE against the tokenizer library, in short chunks and whole, and back again."""

from __future__ import annotations

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import bpe

RANKS = f"file://{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def tokens(spark):
    return bpe.load_ranks(spark, RANKS)


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_ids_and_bytes_equal_the_library(spark, odd_docs, tokens, library):
    coded = bpe.decode(bpe.encode(odd_docs, tokens, chunk_chars=1000, overlap_chars=50), tokens)
    got = sorted((str(r.doc_id), list(r.token_ids), bytes(r.decoded)) for r in coded.collect())
    want = sorted((str(r.doc_id), library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in odd_docs.collect())
    assert got == want


def test_no_rows(no_docs, tokens):
    assert bpe.decode(bpe.encode(no_docs, tokens), tokens).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab 1,'s\n\té", max_size=300), st.integers(20, 60), st.integers(3, 19))
def test_stitched_chunks_cut_only_between_pieces(text, size, overlap):
    windows = [text[at : at + size + overlap] for at in range(0, len(text), size)]
    meets = [bpe.stitch_point(w, size, bpe.SPLIT_PATTERN) if len(w) > size else len(w) for w in windows]
    parts = list(bpe.stitch(windows, meets, size))
    assert "".join(parts) == text
    ends, at = {0, *bpe.piece_ends(text, bpe.SPLIT_PATTERN)}, 0
    for part in parts:
        at += len(part)
        assert at in ends
