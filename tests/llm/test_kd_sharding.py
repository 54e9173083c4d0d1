"""K-d tree shards: near equal bytes, whole groups of copies and gapless slots."""

import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import kd_sharding

SCHEMA = "doc_id bigint, text string, source string, lang string"


def made_up(count, hot=0.3, seed=9):
    rng = random.Random(seed)
    return [(k, f"{rng.randrange(count // 2)} " + "é" * int(rng.paretovariate(1.2) * 20 % 3000), "hot" if rng.random() < hot else f"s{rng.randrange(9)}",
             rng.choice(["en", "de", None])) for k in range(count)]


def check(rows, got, shards):
    texts = {r[0]: r[1] or "" for r in rows}
    sizes, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    assert len(got) == len(rows)
    for r in got:
        text = texts[r["doc_id"]]
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        places[text].add(r["shard"])
    assert set(sizes) <= set(range(shards))
    assert all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_have_near_equal_bytes(spark, shards):
    rows = made_up(3000)
    sizes = check(rows, kd_sharding.assign(spark.createDataFrame(rows, SCHEMA), shards).collect(), shards)
    fair = sum(sizes.values()) / shards
    assert len(sizes) == shards and all(abs(s - fair) <= 0.03 * fair for s in sizes.values())


def test_large_group_of_copies_stays_whole(spark):
    rows = made_up(1500)
    rows += [(5000 + k, "copy " * 60, "hot", "en") for k in range(int(sum(len(r[1].encode()) + 1 for r in rows) / 600))]
    sizes = check(rows, kd_sharding.assign(spark.createDataFrame(rows, SCHEMA), 8).collect(), 8)
    *others, largest = sorted(sizes.values())
    assert largest > 1.5 * others[-1] and others[-1] <= 1.2 * others[0]


def test_target_bytes_and_odd_rows(spark):
    rows = [(1, None, None, None), (2, "", "a", None), (None, "x" * 900, "a", "en"), (4, "y" * 900, None, "en"), (5, "y" * 900, "b", "en"), (5, "y" * 900, "b", "en")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", shard string")
    got = kd_sharding.assign(docs, target_bytes=1900).collect()
    assert len(got) == 6 and {r["shard"] for r in got} == {0, 1}
    assert kd_sharding.assign(docs.limit(0)).count() == 0 and kd_sharding.assign(docs.limit(0), 8).count() == 0


def test_splits_along_the_widest_dimension_at_the_median(spark):
    # node 0: one source and language, many lengths; node 1: four sources of equal length
    rows = [(k, "x" * 2 ** (k % 8), "s", "en", 0) for k in range(400)] + [(k, "y" * 20, f"s{k % 4}", "en", 1) for k in range(400, 800)]
    docs = spark.createDataFrame(rows, SCHEMA + ", node int")
    tie = F.xxhash64("doc_id")
    at = docs.select("node", F.length("text").alias("bytes"), kd_sharding._position(F.log2(F.length("text")) / 64, tie).alias("by_length"),
                     kd_sharding._position(kd_sharding._spread(F.col("source")), tie).alias("by_source"),
                     kd_sharding._position(kd_sharding._spread(F.col("lang")), tie).alias("by_lang"))
    splits = {node: rest for node, *rest in kd_sharding.split_nodes(at, {0: 2, 1: 2})}
    assert {node: kd_sharding.DIMENSIONS[s[0]] for node, s in splits.items()} == {0: "by_length", 1: "by_source"}
    placed = at.collect()
    for node, (dimension, cut, left) in splits.items():
        line = sorted((r[kd_sharding.DIMENSIONS[dimension]], r["bytes"]) for r in placed if r["node"] == node)
        total, sums = sum(b for _, b in line), [0]
        for _, size in line:
            sums.append(sums[-1] + size)
        below = sum(b for p, b in line if p < cut)
        assert left == 1 and abs(below - total / 2) == min(abs(s - total / 2) for s in sums)
