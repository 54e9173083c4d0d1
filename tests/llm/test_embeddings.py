"""Embedding groups against a plain comparison of all pairs."""

import math

import numpy as np

from tidemark.llm import embeddings


def plain(rows, threshold):
    """(id, links, component) by comparing every pair of rows."""
    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, dtype=np.float64)
        return v / np.linalg.norm(v)

    items = [(i, label, unit(v)) for i, v, label in rows if i is not None]
    near = {a: [b for b in range(len(items)) if b != a and items[a][1] is not None and items[a][1] == items[b][1]
                and items[a][2] is not None and items[b][2] is not None and items[a][2].size == items[b][2].size
                and items[a][2] @ items[b][2] >= threshold] for a in range(len(items))}
    group = {a: items[a][0] for a in near}
    while any(group[b] < group[a] for a in near for b in near[a]):
        for a in near:
            group[a] = min([group[a], *(group[b] for b in near[a])])
    return sorted((items[a][0], len(near[a]), group[a]) for a in near)


def clustered(rng, rows, size, spread):
    centres = rng.normal(size=(max(1, rows // 15), size))
    return centres[rng.integers(0, len(centres), rows)] + rng.normal(size=(rows, size)) * spread


def found(frame):
    return sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in frame.collect())


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = clustered(rng, 400, 8, 0.28)
    rows = [(int(k), v.astype(np.float32).tolist(), int(k) % 2) for k, v in enumerate(vectors)]
    rows += [(1000 + k, rows[5][1], 1) for k in range(40)]  # one large group of equal vectors
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    want = plain(rows, 0.93)
    assert sum(n for _, n, _ in want) > 2000
    assert found(embeddings.near_duplicates(frame)) == want
    # small cells and blocks split the groups over many borders and tasks
    assert found(embeddings.near_duplicates(frame, cell_rows=10, block_rows=7)) == want


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, [1.0, 0.0], 2), (5, None, 1), (6, [0.0, 0.0], 1),
            (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [None, 1.0], 1), (10, [], 1), (11, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1),
            (12, None, 1)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, embedding array<float>, label int, component_id string")
    got = embeddings.near_duplicates(frame)
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert found(got) == plain(rows, 0.93)
    assert found(got)[:2] == [(1, 1, 1), (2, 1, 1)]
    assert found(embeddings.near_duplicates(frame.limit(0))) == []
    assert found(embeddings.near_duplicates(frame.where("vec_id = 5"))) == [(5, 0, 5)]
