"""Compressed token files: exact round trips, and access from any position."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import token_files
from tests.llm.conftest import ENGLISH, ODD_TEXTS, varied

# Made up for the tests: prose, and white space in all places where words could be told apart wrongly.
SPACED = ["a  b", " a b", "a b ", "a\n b", "a \nb", "a  b", "a b c", " ", "  ", "it's 'tis don't", "x\t y\r\n z", "<|endoftext|> a", "ａ ｂ…  ｃ"]
TEXTS = [varied(ENGLISH, n % 30, 10 + n) for n in range(60)] + SPACED + ODD_TEXTS


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def expected(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for text in TEXTS]


def test_words_give_the_ids_of_whole_texts(definition, expected, monkeypatch):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 50)
    words = token_files.WordIds(definition)
    assert [ids.tolist() for ids in words.encode([t or "" for t in TEXTS])] == [ids[:-1] for ids in expected]
    assert [words.encode_long(t or "").tolist() for t in TEXTS] == [ids[:-1] for ids in expected]


def test_a_word_is_tokenised_once_whatever_follows_it(definition):
    words = token_files.WordIds(definition)
    texts = ["one two, two. two\nthree two! two", "two \n", "", "two\n\nthree"]  # a text's last white space is not the next one's
    found = [ids.tolist() for ids in words.encode(texts)]
    assert found == [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert len([piece for piece in words.known if piece.startswith(b" two")]) == 1


def test_words_with_any_letter_get_the_ids_of_the_whole_tokenizer(definition):
    words = token_files.WordIds(definition)
    texts = [f"{start}a{chr(code)}b" for code in range(0x500) for start in ("", "x ")]
    assert [ids.tolist() for ids in words.encode(texts)] == [found.ids for found in words.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_files_give_back_every_document_in_order(spark, scratch, definition, expected, monkeypatch):
    docs = spark.createDataFrame([(3 * n, text) for n, text in enumerate(TEXTS)], "doc_id long, text string").repartition(7)
    token_files.write(docs, f"{scratch}/ids", definition, 2)
    rows = {r.doc_id: r for r in token_files.read(spark, f"{scratch}/ids").collect()}
    assert len(rows) == len(TEXTS)
    start = 0
    for n, ids in enumerate(expected):
        row = rows[3 * n]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    some = token_files.read(spark, f"{scratch}/ids", keys=[3, 150, 7]).collect()
    assert {r.doc_id: r for r in some} == {key: rows[key] for key in (3, 150)}


def test_repeated_rows_null_keys_and_no_rows(spark, scratch, odd_docs, no_docs, definition):
    token_files.write(odd_docs, f"{scratch}/odd", definition, 2)
    found = token_files.read(spark, f"{scratch}/odd").collect()
    assert len(found) == odd_docs.count() and min(found, key=lambda r: r.start).doc_id is None
    token_files.write(no_docs, f"{scratch}/none", definition, 2)
    assert token_files.read(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("first_rule", [20, 70_000])
def test_any_span_of_a_block_can_be_read(first_rule):
    ids = np.tile([5, 5, 5, 7, 9, 5, 7], 400)
    last = np.zeros(len(ids), bool)
    last[[10, 11, 500, -1]] = True
    symbols, ends, rules, lengths = token_files.compress(ids, last, first_rule)
    assert len(symbols) < len(ids) / 10 and ends.sum() == last.sum()
    width = 2 if first_rule < 1 << 16 else 4
    block = token_files.Block({
        "symbol_bytes": width, "first_rule": first_rule, "lengths": lengths.astype("<u4").tobytes(),
        "symbols": symbols.astype(f"<u{width}").tobytes(), "rules": rules.astype(f"<u{width}").tobytes(),
    })
    for start, end in [(0, len(ids)), (0, 0), (3, 4), (11, 500), (999, 1234), (len(ids) - 1, len(ids))]:
        assert block.ids(start, end).tolist() == ids[start:end].tolist()
