"""Pseudo-likelihood: exact gradients, whole distributions, and held-out texts against garbled ones."""

import random
import zlib

import numpy as np
import pyarrow as pa

from tidemark.llm import pseudo_likelihood as lm


def made_up_texts(count, seed):
    """Texts in which each word largely decides the next."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(60)]
    for _ in range(count):
        at, text = rng.randrange(60), []
        for _ in range(80):
            at = (at * 7 + rng.choice([1, 2])) % 60
            text.append(words[at])
        yield text


def random_model(seed):
    rng = np.random.default_rng(seed)
    vocabulary = lm.Vocabulary.of_counts(rng.integers(0, 9, lm.BUCKETS))
    return rng, vocabulary, [w.astype(np.float64) + rng.normal(size=w.shape) * 0.1 for w in lm.new_weights()]


def test_gradients_match_differences():
    rng, vocabulary, weights = random_model(1)
    line = np.concatenate([[lm.EDGE] * 2, rng.integers(0, lm.LEAVES, 20), [lm.EDGE] * 2, [3, 70, 70], [lm.EDGE] * 2]).astype(np.int32)
    slopes = []
    for weight, (rows, slope, _) in zip(weights, lm.gradients(weights, line, vocabulary)):
        slopes.append(np.zeros_like(weight))
        slopes[-1][rows] = slope
    kind, member = (70 - lm.FREQUENT) % lm.CLASSES, (70 - lm.FREQUENT) // lm.CLASSES
    for layer, place in [(0, (70, 3)), (0, (lm.EDGE, 1)), (1, (5, 6)), (2, (0, 4)), (3, (3, 7)), (3, (lm.FREQUENT + kind, 2)),
                         (4, (kind, member * lm.HIDDEN + 5)), (4, (kind, 9))]:
        sides = []
        for shift in (1e-5, -1e-5):
            weights[layer][place] += shift
            sides.append(-lm.log_chances(weights, line, vocabulary).mean())
            weights[layer][place] -= shift
        assert np.isclose((sides[0] - sides[1]) / 2e-5, slopes[layer][place], rtol=1e-4, atol=1e-9)


def test_likelihood_matches_sum_over_all_buckets():
    """Each word's chance against a plain sum over every bucket that could stand in its place."""
    rng, vocabulary, weights = random_model(2)
    embedding, inner, bias, first, second = weights
    text = rng.integers(0, lm.BUCKETS, 12)
    leaves = [lm.EDGE] * 2 + vocabulary.leaf[text].tolist() + [lm.EDGE] * 2
    total = 0.0
    for k, bucket in enumerate(text):
        around = np.concatenate([embedding[leaves[k + j]] for j in (0, 1, 3, 4)])
        hidden = np.tanh(around @ inner + bias)[0]
        one = np.exp(first @ hidden + vocabulary.first)
        two = np.exp(second.reshape(lm.CLASSES, lm.MEMBERS, lm.HIDDEN) @ hidden + vocabulary.second)
        two *= (one[lm.FREQUENT:] / two.sum(axis=1))[:, None]
        of_leaf = np.concatenate([one[:lm.FREQUENT], two.T.ravel()])
        of_bucket = of_leaf[vocabulary.leaf] * np.exp(vocabulary.share)
        total += np.log(of_bucket[bucket] / of_bucket.sum())
        assert np.isclose(of_bucket.sum(), one.sum())
    assert np.isclose(lm.log_likelihood(weights, text, vocabulary), total, rtol=1e-5)


def test_untrained_chances_are_frequencies():
    counts = np.random.default_rng(3).integers(0, 9, lm.BUCKETS)
    vocabulary = lm.Vocabulary.of_counts(counts)
    found = lm.log_likelihoods(lm.new_weights(), list(np.arange(lm.BUCKETS, dtype=np.int32)[:, None]), vocabulary)
    assert np.allclose(np.exp(found), (counts + 0.5) / (counts + 0.5).sum(), rtol=1e-3)


def test_context_tells_rare_words_apart():
    # both words are as rare as thousands of others, and each has a neighbour of its own
    counts = np.ones(lm.BUCKETS)
    counts[:2] = 1000
    vocabulary = lm.Vocabulary.of_counts(counts)
    right, wrong = [np.array(t, dtype=np.int32) for t in ([0, 70_000, 0], [1, 90_000, 1])], [np.array(t, dtype=np.int32) for t in ([0, 90_000, 0], [1, 70_000, 1])]
    weights = lm.train(lm.new_weights(), (vocabulary.leaf[t] for t in right * 3000), vocabulary, size=512)[0]
    for good, bad in zip(right, wrong):
        assert lm.log_likelihood(weights, good, vocabulary) > lm.log_likelihood(weights, bad, vocabulary) + 1


def test_punctuation_marks_are_words_of_their_own():
    known = lm.Buckets()
    assert lm.buckets_of("Yes, (no)!", known).tolist() == lm.buckets_of("yes , ( no ) !", known).tolist()
    assert lm.buckets_of("Yes, (no)!", known).size == 6


def test_texts_split_together_have_the_words_of_each():
    # made-up texts: odd white space, marks, capitals whose small letter depends on what follows, and runs that repeat
    texts = ["\x1c a\x85b c\u3000d  \u0130I", "", None, "  a,b  a,b ", "\u0391\u03a3 \u0391\u03a3. x_y", "w" * 9, "\n"] * 3
    expected = [[zlib.crc32(word.encode()) % lm.BUCKETS for word in lm.TOKEN.findall((text or "").lower())] for text in texts]
    assert [words.tolist() for words in lm.buckets_of_all(pa.array(texts), lm.Buckets())] == expected
    assert list(lm.buckets_of_all(pa.array([], pa.string()), lm.Buckets())) == []


def test_words_split_once_score_like_their_texts(spark):
    rows = [(k, " ".join(text)) for k, text in enumerate(made_up_texts(40, 6))] + [(None, "w1, W2"), (50, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    words = lm.with_words(docs).checkpoint()
    model = lm.fit(words)
    assert all(np.array_equal(a, b) for a, b in zip(model[0], lm.fit(docs)[0]))
    assert lm.score(words, model).collect() == lm.score(docs, model).collect()


def test_every_position_is_trained_on():
    vocabulary = lm.Vocabulary.of_counts(np.ones(lm.BUCKETS))
    texts = [np.arange(n, dtype=np.int32) for n in (0, 1, 3, 7, 8, 1500)]
    for size in (1, 2, 512, 4096):
        assert lm.train(lm.new_weights(), iter(texts[:4]), vocabulary, size=size)[1] == 11
    assert lm.train(lm.new_weights(), iter(texts), vocabulary, size=512)[1] == 1519


def test_texts_score_alike_alone_and_together():
    rng, vocabulary, weights = random_model(4)
    texts = [rng.integers(0, lm.BUCKETS, n) for n in (0, 1, 40_000, 0, 2, 16_384, 5, 0)]
    together = lm.log_likelihoods(weights, texts, vocabulary)
    assert np.allclose(together, [lm.log_likelihood(weights, t, vocabulary) for t in texts])


def test_means_are_weighted_by_use():
    weights = [[np.full(s, float(k), dtype=np.float32) for s in lm.SHAPES] for k in (1, 5)]
    uses = [[np.full(s[0], n) for s in lm.SHAPES] for n in (3, 1)]
    uses[1][0][7] = 0
    blocks = [pa.RecordBatch.from_pylist([b], schema=lm.BLOCK) for w, u in zip(weights, uses) for b in lm.pack(w, u)]
    means = {(b["layer"], b["start"]): np.frombuffer(b["weights"], dtype=np.float32) for r in lm.mean_blocks(iter(blocks)) for b in r.to_pylist()}
    assert sum(m.size for m in means.values()) == sum(w.size for w in weights[0])
    first = means[0, 0].reshape(-1, lm.EMBEDDING)
    assert (first[7] == 1).all() and (np.delete(first, 7, axis=0) == 2).all() and (means[4, 0] == 2).all()


def test_passages_cover_the_whole_text():
    text = np.arange(100_000)
    got = lm.passages(text)
    assert got.size == 1024 and got[0] == 0 and got[-1] == 99_999 and lm.passages(text[:1024]).size == 1024


def test_held_out_texts_beat_shuffled_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(k, " ".join(t), "x") for k, t in enumerate(made_up_texts(1500, 3))], "doc_id bigint, text string, n_words string")
    model = lm.fit(docs.repartition(3), first_docs=600)
    rng, rows = random.Random(4), []
    for k, text in enumerate(made_up_texts(100, 5)):
        rows += [(2 * k, " ".join(text)), (2 * k + 1, " ".join(rng.sample(text, len(text))))]
    rows += [(1000, None), (1001, " \n"), (None, "w1 w2"), (1002, "w5 " * 30_000)]
    got = {r["doc_id"]: r for r in lm.score(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()}
    assert sum(got[2 * k]["per_word"] > got[2 * k + 1]["per_word"] for k in range(100)) >= 98
    assert [(got[k]["n_words"], got[k]["log_likelihood"], got[k]["per_word"]) for k in (1000, 1001)] == [(0, 0.0, None)] * 2
    assert got[None]["n_words"] == 2 and got[1002]["n_words"] == 30_000
    empty = docs.limit(0)
    assert lm.score(empty, lm.fit(empty)).count() == 0
