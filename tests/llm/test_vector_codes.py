"""Codebooks and codes against plain Lloyd rounds over all vectors at once."""

import numpy as np
import pytest

from tidemark.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, part int"


def plain_codes(rows, entries, positions, rounds):
    kept = [(k, v) for k, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    whole = [[int(np.floor(np.float64(np.float32(x)) * 1024)) for x in v] for _, v in kept]
    width = len(whole[0]) // positions
    parts = [[tuple(v[p * width:(p + 1) * width]) for v in whole] for p in range(positions)]
    first = sorted(range(len(kept)), key=lambda k: kept[k][0])[:entries]
    books = [[own[k] for k in first] for own in parts]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for own, book in zip(parts, books):
            codes = [nearest(part, book)[1] for part in own]
            for k in range(len(book)):
                members = [part for part, code in zip(own, codes) if code == k]
                if members:
                    book[k] = tuple(sum(xs) // len(members) for xs in zip(*members))
    found = [[nearest(part, book) for part in own] for own, book in zip(parts, books)]
    return {kept[k][0]: ("".join(f"{own[k][1]:02x}" for own in found), sum(own[k][0] for own in found)) for k in range(len(kept))}, books


@pytest.mark.parametrize("scale", [1, 3e4])
def test_equal_to_plain_rounds(spark, scale):
    rng = np.random.default_rng(8)
    vectors = [(rng.normal(size=8) * scale).astype(np.float32).tolist() for _ in range(120)]
    vectors += [[0.5] * 8] * 60  # one frequent vector
    vectors += [None, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.0] * 8]
    rows = [(1000 - k, v) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([(k, v, k % 3 or None, "clash", 7) for k, v in rows], SCHEMA)
    codebooks = vector_codes.fit(table, entries=12)
    got = vector_codes.with_group_error(vector_codes.encode(table, codebooks)).collect()
    want, books = plain_codes(rows, 12, 4, 4)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want
    assert codebooks.tolist() == [[list(entry) for entry in book] for book in books]
    for row in got:
        assert row["part"] == 7
        assert row["label_error"] == sum(error for k, (_, error) in want.items() if (k % 3 or None) == row["label"])


def test_few_repeated_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0] * 4, 0, "", 0), (1, [1.0] * 4, 0, "", 0), (None, [2.0] * 4, None, "", 0)], SCHEMA)
    rows = vector_codes.encode(few, vector_codes.fit(few)).collect()
    assert [(r["vec_id"], r["code"], r["error"]) for r in rows[:2]] == [(1, rows[0]["code"], rows[0]["error"])] * 2
    assert len(rows) == 3
    none = few.limit(0)
    codebooks = vector_codes.fit(none)
    assert codebooks.size == 0
    assert vector_codes.with_group_error(vector_codes.encode(none, codebooks)).count() == 0
    assert vector_codes.digest(codebooks) == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
