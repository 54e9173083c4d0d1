"""Joined encodings against encoding the whole text at once, and exact round trips."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = bpe.Vocabulary.read(FILE)
PARTS = ["a", "the", "ab" * 30, " ", "   ", "\n", "\n\n", " ", "'", "'ll", "!'s", "''", "12", "9", "é", "ß", "漢字", "😀", "👩‍👩‍👧", "<|endoftext|>",
         "<|endof", "text|>", "\x00", "İ", ".", "...", "====", "_", "x" * 50]


@pytest.fixture(scope="module")
def tokenizer():
    """Another library's tokenizer of the same vocabulary, which encodes texts whole."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def in_pieces(text, size):
    parts = [text[k:k + size] for k in range(0, len(text), size)]
    starts = [len(text[:k].encode()) for k in range(0, len(text), size)]
    return bpe.join_all(VOCABULARY, text.encode(), [bpe.encode_part(VOCABULARY, p, s) for p, s in zip(parts, starts)]).ids.tolist()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=60), st.integers(1, 40))
def test_joined_pieces_equal_whole_encoding(tokenizer, parts, size):
    text = "".join(parts)
    if text:
        assert in_pieces(text, size) == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_unsplit_runs(tokenizer):
    rng = random.Random(6)
    for alphabet in ("ab", "etaoin", "é漢", " ", "=", "0123456789", "'s!"):
        text = "".join(rng.choices(alphabet, k=6000))
        assert in_pieces(text, 701) == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark, tokenizer):
    rng = random.Random(7)
    texts = [None, "", " ", "short one", "".join(rng.choices(PARTS, k=900)), "x" * 5000, "x" * 5000, "日本" * 800]
    docs = spark.createDataFrame([(k if k < 6 else None, t, "clash") for k, t in enumerate(texts)], "doc_id bigint, text string, tokens string")
    got = bpe.decode(bpe.encode(docs, FILE, piece_chars=500), FILE)
    assert got.columns == ["doc_id", "text", "tokens", "decoded"]
    rows = got.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["tokens"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    assert bpe.encode(docs.limit(0), FILE).count() == 0
