"""Mixing: targets against a plain water-filling, amounts in whole documents, even spread and odd rows."""

import random

import pytest

from tidemark.llm import mixing

SCHEMA = "doc_id bigint, text string, source string"


def plain_targets(sizes, weights, total, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, free, left = {}, set(order), total * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def documents(seed=4, count=900):
    rng = random.Random(seed)
    sources = ["big"] * 12 + ["a", "b", "Z", "é", None, "tiny"]
    return [(k, " ".join(f"w{k}x{i}" for i in range(rng.choice([1, 9, 40, 300]))), rng.choice(sources)) for k in range(count)]


@pytest.mark.parametrize("total", [0.4, 1.5, 2.0])
def test_each_source_gives_its_target(spark, total):
    rows = documents()
    got = mixing.plan_mix(spark.createDataFrame(rows, SCHEMA), total=total, block_words=64).collect()
    assert len(got) == len(rows)
    source = {k: s for k, _, s in rows}
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in {r[2] for r in rows}}
    want = plain_targets(sizes, (3, 1, 2), total, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["taken"] <= 2 * r["size"] and r["taken"] == r["size"] * len(r["slots"])
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(want[source[r["doc_id"]]])
        taken[source[r["doc_id"]]] += r["taken"]
    longest = {s: max(len(t.split()) for _, t, x in rows if x == s) for s in sizes}
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 + 1 for s in sizes)


def test_sources_are_spread_evenly(spark):
    blocks = {0: 500, 1: 300, 2: 199, 3: 1}
    sources = spark.createDataFrame([(r, n, sum(list(blocks.values())[:r])) for r, n in blocks.items()], "rank int, blocks bigint, first bigint")
    got = sorted(mixing.slot_schedule(sources, 1000).collect())
    assert [r["slot"] for r in got] == list(range(1000))
    assert sorted((r["rank"], r["block"]) for r in got) == [(r, b) for r, n in blocks.items() for b in range(n)]
    for end in range(100, 1001, 100):
        for rank, n in blocks.items():
            assert abs(sum(r["rank"] == rank for r in got[:end]) - n * end / 1000) <= 4


def test_mixed_rows_keep_columns_and_texts(spark):
    rows = [(*r, "clash") for r in documents(count=200)] + [(900, None, "a", "x"), (901, "  ", None, "x"), (None, "one two", "a", None), (None, "one two", "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", slot string")
    got = mixing.mix(docs, block_words=32).collect()
    plan = {(r["doc_id"], r["size"]): r["taken"] for r in mixing.plan_mix(docs, block_words=32).collect()}
    texts = {r[0]: r[1] for r in rows}
    words = {}
    for r in got:
        assert texts[r["doc_id"]] == r["text"]
        words[r["doc_id"]] = words.get(r["doc_id"], 0) + len(r["text"].split())
    assert words == {k: n for (k, _), n in plan.items() if n}
    assert mixing.mix(docs.limit(0)).count() == 0 and mixing.plan_mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs.where("text IS NULL")).count() == 0
    assert mixing.mix(docs).columns == ["doc_id", "text", "source", "slot"]
