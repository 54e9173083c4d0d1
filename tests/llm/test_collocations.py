"""Collocations and Misra-Gries summaries against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import collocations


def plain_counts(rows, longest=3):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        totals[lang] += 0
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[k:k + size])) for k in range(len(words) - size + 1))
    return counts, totals


def plain_collocations(rows, threshold, top):
    counts, totals = plain_counts(rows)
    found = []
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < threshold:
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        longer = [b for (other, phrase), b in counts.items() if other == lang and len(phrase) > len(words) and b >= threshold
                  and any(phrase[k:k + len(words)] == words for k in range(len(phrase)))]
        if not any(100 * b >= 50 * a for b in longer):
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    result = []
    for lang in {row[0] for row in found}:
        for rank, row in enumerate(sorted(r for r in found if r[0] == lang)[:top], 1):
            result.append((lang, rank, row[3].decode(), -row[2], row[4], row[5], totals[lang], -row[1]))
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["a", "The", "b", "of", "É", "é", "\x00", "漢字", "x-y", "ab", "A" * 70]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(150)]
    texts += ["new york. New  York, new\tyork!" * 9, "the the the the " * 40, "of the end\nof the" * 12, "x" * 9000 + " y", None, "", " \t", "...", None]
    return [(text, [None, "en", "de", ""][k % 4]) for k, text in enumerate(texts)] + [("of the end", "en")] * 12


@pytest.mark.parametrize("threshold, top, settings", [(3, 25, {}), (10, 2000, {"block_bytes": 3000, "part_bytes": 500})])
def test_equal_to_plain_counting(spark, rows, threshold, top, settings):
    docs = spark.createDataFrame([(k if k < 170 else 170, t, l, "clash", 1) for k, (t, l) in enumerate(rows)],
                                 "doc_id int, text string, lang string, block string, phrase int")
    got = collocations.collocations(docs, threshold, top=top, **settings)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, threshold, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(5)
    for threshold in (2, 7, 40):
        stream = np.minimum(rng.zipf(1.3, 20000), 4000000000).astype(np.uint32)
        summary = collocations.Summary(stream.size // threshold + 1)
        for part in np.split(stream, 50):
            summary.merge(*collocations.add_counts(part))
            assert summary.keys.size <= summary.capacity
        keys, counts = np.unique(stream, return_counts=True)
        assert summary.error < threshold
        assert set(keys[counts >= threshold]) <= set(summary.frequent(threshold))
