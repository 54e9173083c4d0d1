"""SimHash grouping against a plain comparison of all pairs."""

import random

import numpy as np
import xxhash

from tidemark.llm import simhash
from tidemark.llm.linking import connected_components


def plain_fingerprint(text, width=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {i: " " for i in (9, 10, 11, 12, 13)}).split(" ") if w]
    shingles = [" ".join(words[k:k + width]) for k in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest id reachable, by comparing every pair."""
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[b] < group[a]:
                    group[a] = group[b]
                    changed = True
    return group


def test_fingerprint_follows_its_definition():
    texts = [None, "", " \t\n", "One", "a b c", "A b\x0bC d", "x y z w " * 30, "é É b c d e f", "a b c d e\x85f g"]
    for text in texts:
        assert simhash.simhash(text, 4) % (1 << 64) == plain_fingerprint(text)


def test_long_text_in_slices_equals_whole(monkeypatch):
    text = " ".join(random.Random(1).choices("abcdefgh", k=1000))
    whole = simhash.simhash(text, 4)
    monkeypatch.setattr(simhash, "_SLICE", 37)
    assert simhash.simhash(text, 4) == whole


def test_trees_find_all_neighbours(monkeypatch):
    monkeypatch.setattr(simhash, "_FRONTIER", 50)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 10, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))) for _ in range(300)], dtype=np.uint64)
    bits = np.unique(centres[rng.integers(0, 10, 300)] ^ flips)
    shard = rng.integers(0, 3, bits.size)
    shard[:3] = [0, 1, 2]
    found = {(int(q), int(m)) for a, b in simhash.search_trees(simhash.grow_trees(bits, shard), bits, bits, shard, 4)
             for q, m in zip(a, b)}
    assert found == {(q, m) for q in range(bits.size) for m in range(bits.size)
                     if shard[q] == shard[m] and int(bits[q] ^ bits[m]).bit_count() <= 4}


def test_groups_equal_all_pairs_comparison(spark):
    rng = random.Random(5)
    prints = {}
    for centre in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            prints[len(prints) * 7 + 3] = value
            for _ in range(rng.randrange(4)):
                value ^= 1 << rng.randrange(64)
    distinct = {v: min(k for k in prints if prints[k] == v) for v in prints.values()}
    rows = [(i, v - (1 << 64) if v >> 63 else v) for v, i in distinct.items()]
    for block in (4, 1024):  # many small blocks of one shard, or one block each
        links = simhash.similar_fingerprints(spark.createDataFrame(rows, "id bigint, bits bigint"), 4, block_rows=block)
        got = {r["node"]: r["component"] for r in connected_components(links, "id", "root").collect()}
        want = plain_groups({i: v for v, i in distinct.items()}, 4)
        assert {i: got.get(i, i) for i in want} == want


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{k}" for k in range(400))
    rows = [(5, None, "x"), (4, "", "x"), (9, "  ", None), (7, base, None), (3, base.upper(), "x"), (8, base + " end", "x"),
            (6, "something else entirely here now", "x"), (None, base, "x"), (6, "something else entirely here now", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = simhash.near_duplicates(docs)
    assert got.columns == ["doc_id", "fingerprint", "component_id", "kept"]
    found = sorted((r.doc_id, r.component_id) for r in got.collect())
    assert found == [(3, 3), (4, 4), (5, 4), (6, 6), (6, 6), (7, 3), (8, 3), (9, 4)]
    assert {r.fingerprint for r in got.where("component_id = 4").collect()} == {"0" * 16}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    hub = [(500, 500 + k) for k in range(1, 300)] + [(700, 20)]
    got = connected_components(spark.createDataFrame(chain + hub + [(9, 9)], "a bigint, b bigint"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([20, *range(500, 800)], 20)}
