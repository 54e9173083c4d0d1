"""Multiple-instance toxicity model: held-out accuracy, located sentences and odd rows."""

import random

import pytest

from tidemark.llm import toxicity

RUDE = ["grobble", "snarfed", "blightly", "wurgle"]  # made-up insults for the test


def made_up_texts(count, seed):
    """(id, text, toxic, index of the rude sentence); texts of 1 to 60 sentences."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "se") for b in ("ran", "dil", "vos", "pem", "nit", "gar")]
    for k in range(count):
        sentences = [" ".join(rng.choices(words, k=rng.randrange(4, 12))) for _ in range(rng.choice([1, 3, 10, 60]))]
        bad = rng.randrange(len(sentences)) if k % 4 == 0 else None
        if bad is not None:
            sentences[bad] += " " + rng.choice(RUDE).upper()
        yield k, ". ".join(sentences) + ".", int(bad is not None), bad


@pytest.fixture(scope="module")
def model(spark):
    rows = list(made_up_texts(600, 1))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, "x"), (9999, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(9999, 0), (None, 1), (3, None)], "doc_id bigint, toxic int")
    return toxicity.fit(docs, labels)


def test_held_out_documents_and_sentences(spark, model):
    rows = list(made_up_texts(300, 2))
    got = {r["doc_id"]: r for r in toxicity.score(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string"), model).collect()}
    right = sum(got[k]["predicted"] == toxic for k, _, toxic, _ in rows)
    assert right >= 0.98 * len(rows)
    hits = [r for r in rows if r[2] and got[r[0]]["predicted"]]
    for k, text, _, bad in hits:
        starts = [s["start"] for s in got[k]["offending"]]
        sentences = [text[s["start"]:s["start"] + s["length"]] for s in got[k]["offending"]]
        assert starts and any(w.upper() in s for w in RUDE for s in sentences), (bad, sentences)


def test_odd_rows(spark, model):
    rows = [(1, None, "a"), (2, "", "b"), (3, "?! ...", "c"), (None, "İ karan. You GROBBLE!", "d"), (5, "kadil " * 50_000, None)]
    got = toxicity.score(spark.createDataFrame(rows, "doc_id bigint, text string, score string"), model)
    assert got.columns == ["doc_id", "text", "score", "predicted", "offending"]
    by = {r["doc_id"]: r for r in got.collect()}
    assert [by[k]["predicted"] for k in (1, 2, 3, None, 5)] == [0, 0, 0, 1, 0]
    assert by[1]["score"] == by[2]["score"] == 0.0
    assert [s["start"] for s in by[None]["offending"]] == [8]


def test_one_label_only_scores_low(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int")
    for known in (labels, labels.limit(0)):
        assert toxicity.score(docs, toxicity.fit(docs, known)).first()["predicted"] == 0
