"""Encodings from the prefix table against the model's own library."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.llm import sentence_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
with open(FILE, "rb") as model:
    TABLE = sentence_pieces.PrefixTable(model.read())
PIECES = sorted(TABLE.ids)


def library_ids(text):
    return TABLE.processor.encode(text, add_bos=True, add_eos=True)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=4), st.sampled_from([" ", "▁", "<s>", "<0x41>", "\n", " " * 15, " " * 33])), max_size=12))
def test_equal_to_the_library(parts):
    text = "".join(parts)
    assert np.frombuffer(TABLE.encode(text), "<i4").tolist() == library_ids(text)


def test_pairs_equal_merging_them():
    rng = np.random.default_rng(2)
    for left, right in rng.choice(list(TABLE.pieces), (20000, 2)).tolist():
        pair = [TABLE.pieces[left], TABLE.pieces[right]]
        assert TABLE.stay_apart(left, right) == (TABLE.merged("".join(pair)) == pair)


def test_documents_round_trip(spark):
    texts = [None, "", " ", "  two  spaces ", "plain words", "plain words", "é漢字😀\x00\n", "ab" * 40000, "word " * 30000]
    docs = spark.createDataFrame([(k if k else None, t, "clash") for k, t in enumerate(texts)], "doc_id int, text string, tokens string")
    tokens = sentence_pieces.encode(docs, FILE)
    got = sentence_pieces.decode(tokens, FILE)
    assert got.columns == ["doc_id", "text", "tokens", "decoded"]
    rows = got.collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = library_ids(row["text"] or "")
        assert row["tokens"] == want
        assert row["decoded"] == TABLE.processor.decode(want)
    at_once = sentence_pieces.encode_and_decode(docs.withColumn("packed", F.lit("clash")), FILE)
    assert at_once.columns == ["doc_id", "text", "tokens", "packed", "decoded"]
    assert at_once._jdf.queryExecution().executedPlan().toString().count("both(text") == 1
    for row in at_once.collect():
        want = library_ids(row["text"] or "")
        assert (bytes(row["packed"]), row["decoded"]) == (np.array(want, "<u4").tobytes(), TABLE.processor.decode(want))
    assert sentence_pieces.encode(docs.limit(0), FILE).count() == 0
    assert got._jdf.queryExecution().executedPlan().toString().count("ids(text") == 1  # encoded once for both uses


def test_remembered_parts_stay_bounded():
    table = sentence_pieces.PrefixTable(TABLE.processor.serialized_model_proto())
    for k in range(3000):
        text = f"word{k:x} again"
        assert np.frombuffer(table.encode(text), "<i4").tolist() == library_ids(text)
        table.forget(most=100)
    assert len(table.parts) + len(table.older) < 300
