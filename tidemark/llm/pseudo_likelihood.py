"""Score texts by masked pseudo-likelihood with a small bidirectional window network.

The network sees the words on both sides of a masked position and predicts the word there. A document's
score is the sum of the log-probabilities of all its words, each given its neighbours, so fluent texts
of the corpus's kind score higher per word than garbled ones.

Words and punctuation marks are hashed to a fixed number of buckets, which are counted over all documents. The
network predicts in two steps: one of the most frequent buckets or a class, then a leaf of that class. Each of the
12,000 or so most frequent buckets is a leaf of its own; rarer ones share leaves, and their frequency decides within one.
So the probabilities of all buckets add up to 1, and without training they are the buckets' frequencies. The network
is trained in numpy: first on a bounded sample, then in every task on all of its documents, and the tasks' weights
are averaged.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]")
REACH = 2  # words seen on each side
BUCKETS = 1 << 18
FREQUENT, CLASSES, MEMBERS = 64, 64, 256
LEAVES = FREQUENT + CLASSES * MEMBERS
EDGE = LEAVES  # stands for what lies beyond a text's ends
EMBEDDING, HIDDEN = 16, 16
# embeddings, hidden layer, its bias, first step, second step (one row a class)
SHAPES = [(LEAVES + 1, EMBEDDING), (2 * REACH * EMBEDDING, HIDDEN), (1, HIDDEN), (FREQUENT + CLASSES, HIDDEN), (CLASSES, MEMBERS * HIDDEN)]
LIMIT = 3.0  # of a single weight
_BLOCK = 16_384
_SLICE = 240  # rows whose probabilities stay in a core's cache while they are multiplied
_REMEMBERED = 1 << 20
_TOGETHER = 4 << 20  # bytes of text that are split into words at once


class Buckets(dict):
    """Hash buckets (as 32-bit integers) of the lower-case words and marks in each run of text without white space,
    remembered until there are too many."""

    def __missing__(self, run: str) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        lower = run.lower()
        if lower.isalnum():  # one word
            found = self[run] = (zlib.crc32(lower.encode()) % BUCKETS).to_bytes(4, sys.byteorder)
        else:
            found = self[run] = b"".join([(zlib.crc32(token.encode()) % BUCKETS).to_bytes(4, sys.byteorder) for token in TOKEN.findall(lower)])
        return found


def buckets_of_all(texts: pa.Array, known: Buckets) -> Iterator[np.ndarray]:
    """Hash buckets of each text's lower-case words and punctuation marks. Runs that repeat within some megabytes are looked up once."""
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _TOGETHER
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]):
        runs = pc.ascii_split_whitespace(texts[start:end])
        coded = runs.flatten().dictionary_encode()
        found = [known[run] for run in coded.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // 4
        buckets, run = np.frombuffer(b"".join(found), dtype=np.int32), coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[run])])
        # a run's buckets lie together in ``buckets``, from the end of the run before it
        words = buckets[np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[run] - ends[:-1], sizes[run])]
        of_text = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(runs).to_numpy())])]
        yield from (words[a:b] for a, b in pairwise(of_text.tolist()))


def buckets_of(text: str | None, known: Buckets) -> np.ndarray:
    """Hash buckets of one text."""
    return next(buckets_of_all(pa.array([text], pa.string()), known))


@dataclass(frozen=True)
class Vocabulary:
    """Each bucket's leaf and the log of its share of it; log-frequencies of the first step's choices and of each class's leaves."""

    leaf: np.ndarray
    share: np.ndarray
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Vocabulary:
        rank = np.empty(BUCKETS, dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(BUCKETS)
        own = LEAVES * 3 // 4
        leaf = np.where(rank < own, rank, own + rank % (LEAVES - own))
        weight = counts + 0.5  # words that no document had keep a small part
        leaves = np.bincount(leaf, weight, LEAVES)
        members = leaves[FREQUENT:].reshape(MEMBERS, CLASSES).T
        first = np.concatenate([leaves[:FREQUENT], members.sum(axis=1)])
        logs = np.log(weight / leaves[leaf]), np.log(first / first.sum()), np.log(members / members.sum(axis=1, keepdims=True))
        return cls(leaf.astype(np.int32), *(part.astype(np.float32) for part in logs))


def new_weights(seed: int = 5) -> list[np.ndarray]:
    rng = np.random.default_rng(seed)
    return [(rng.normal(size=s) * scale).astype(np.float32) for s, scale in zip(SHAPES, (0.3, 0.2, 0, 0, 0))]


def in_line(texts: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Texts (as leaves) in one line with edges between them, cut into pieces of at least ``size`` positions (but the last).

    Each piece also starts and ends with the ``REACH`` leaves around its positions.
    """
    edge = np.full(REACH, EDGE, dtype=np.int32)
    waiting, length = [edge], REACH
    for text in texts:
        for k in range(0, text.size, size):
            waiting.append(text[k:k + size])
            length += waiting[-1].size
            if k + size >= text.size:
                waiting.append(edge)
                length += REACH
            if length >= size + 2 * REACH:
                line = np.concatenate(waiting)
                yield line
                waiting, length = [line[-2 * REACH:]], 2 * REACH
    if length > 2 * REACH:
        yield np.concatenate(waiting)


def neighbours(line: np.ndarray) -> list[tuple[slice, slice]]:
    """For each neighbour that a position sees: its places in a piece of line, and the rows of the hidden layer's weights for it."""
    sides = [k for k in range(2 * REACH + 1) if k != REACH]
    return [(slice(k, k + len(line) - 2 * REACH), slice(j * EMBEDDING, (j + 1) * EMBEDDING)) for j, k in enumerate(sides)]


def hidden_layer(weights: list[np.ndarray], line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings of a piece of line, and the hidden layer at each of its positions, edges between texts included."""
    embedding, inner, bias, _, _ = weights
    seen = np.take(embedding, line, axis=0)
    return seen, np.tanh(sum((seen[places] @ inner[rows] for places, rows in neighbours(line)), bias))


def choices(weights: list[np.ndarray], leaves: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, Iterator[tuple]]:
    """All choices on the way to some leaves: the order of the leaves by class, and slices of leaves in that order that
    choose alike. Each slice has its class (None in the first step), the right choices, their places in a table of the chances
    of all, and for all choices their weights, frequencies, and the products of both."""
    member, kind = np.divmod(leaves - FREQUENT, CLASSES)
    first = np.where(leaves < FREQUENT, leaves, FREQUENT + kind)
    order = np.argsort(first.astype(np.uint8), kind="stable")
    first, member = first[order], member[order]
    ends = np.cumsum(np.bincount(first, minlength=FREQUENT + CLASSES))[FREQUENT - 1:]

    def slices() -> Iterator[tuple]:
        steps = [(None, 0, leaves.size, first, weights[3], vocabulary.first)]
        steps += [(k, ends[k], ends[k + 1], member, weights[4][k].reshape(MEMBERS, HIDDEN), vocabulary.second[k])
                  for k in np.flatnonzero(np.diff(ends))]
        for k, start, end, right, outer, prior in steps:
            across, frequency = np.ascontiguousarray(outer.T), np.exp(prior)
            weighted = outer * frequency[:, None]
            starts = np.arange(_SLICE) * frequency.size
            for at in range(start, end, _SLICE):
                places = slice(at, min(at + _SLICE, end))
                chosen = right[places]
                yield k, places, chosen, starts[:chosen.size] + chosen, across, frequency, weighted

    return order, slices()


def log_chances(weights: list[np.ndarray], line: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Log-probability of the leaf at each word of a piece of line, given the words around it."""
    inside = line[REACH:-REACH]
    at = np.flatnonzero(inside != EDGE)
    order, slices = choices(weights, inside[at], vocabulary)
    hidden = np.take(hidden_layer(weights, line)[1], at[order], axis=0)
    found = np.zeros(at.size, dtype=hidden.dtype)
    for _, places, right, cells, across, frequency, _ in slices:
        chances = hidden[places] @ across
        np.exp(chances, out=chances)  # finite, since ``train`` bounds the weights
        found[places] += np.log(chances.ravel()[cells] * frequency[right]) - np.log(chances @ frequency)
    back = np.empty_like(found)
    back[order] = found
    return back


def gradients(weights: list[np.ndarray], line: np.ndarray, vocabulary: Vocabulary) -> list[tuple]:
    """Gradients of the mean negative log-probability of the words of a piece of line: for each layer the rows that
    have one, their gradients, and how many words they come from."""
    inner, inside = weights[1], line[REACH:-REACH]
    at = np.flatnonzero(inside != EDGE)
    order, slices = choices(weights, inside[at], vocabulary)
    seen, hidden = hidden_layer(weights, line)
    at, n = at[order], at.size
    ordered = np.take(hidden, at, axis=0)
    below, of_first, of_second, uses = np.zeros_like(ordered), np.zeros_like(weights[3].T), {}, {}
    for k, places, right, cells, across, frequency, weighted in slices:
        own = ordered[places]
        error = own @ across
        np.exp(error, out=error)
        # all chances are ``error * frequency / total``; the frequencies are multiplied in where there are fewer numbers
        total = error @ frequency
        error.reshape(-1)[cells] -= total / frequency[right]
        scale = (1 / (total * n))[:, None]
        below[places] += error @ weighted * scale
        slope = (own * scale).T @ error * frequency
        if k is None:
            of_first += slope
        else:
            of_second[k] = of_second[k] + slope if k in of_second else slope
            uses[k] = uses.get(k, 0) + right.size
    every_below = np.zeros_like(hidden)  # edges predict nothing
    every_below[at] = below
    every_below *= 1 - hidden**2

    # each leaf of the line is a neighbour of up to 2 * REACH words
    of_line, of_inner = np.zeros_like(seen), np.zeros_like(inner)
    for places, rows in neighbours(line):
        of_line[places] += every_below @ inner[rows].T
        of_inner[rows] = seen[places].T @ every_below
    by_leaf = np.argsort(line, kind="stable")
    rows, start, times = np.unique(line[by_leaf], return_index=True, return_counts=True)
    every = slice(None)
    second = np.array([slope.T.ravel() for slope in of_second.values()], dtype=below.dtype).reshape(-1, MEMBERS * HIDDEN)
    return [(rows, np.add.reduceat(np.take(of_line, by_leaf, axis=0), start, axis=0), times), (every, of_inner, n),
            (every, every_below.sum(axis=0, keepdims=True), n), (every, of_first.T, n),
            (np.array(list(uses), dtype=np.int64), second, np.array(list(uses.values()), dtype=np.int64))]


def train(weights: list[np.ndarray], texts: Iterator[np.ndarray], vocabulary: Vocabulary, rate: float = 0.1,
          size: int = _BLOCK) -> tuple[list[np.ndarray], int, list[np.ndarray]]:
    """One pass of Adagrad over all positions of texts (as leaves); returns new weights, the positions seen, and how
    often each row of the weights was used."""
    weights = [w.copy() for w in weights]
    squares = [np.full_like(w, 1e-8) for w in weights]
    uses = [np.zeros(len(w), dtype=np.int64) for w in weights]
    for line in in_line(texts, size):
        if (line[REACH:-REACH] == EDGE).all():
            continue
        for weight, square, used, (rows, slope, n) in zip(weights, squares, uses, gradients(weights, line, vocabulary)):
            total = square[rows] + slope**2
            square[rows] = total
            slope *= rate
            slope /= np.sqrt(total, out=total)
            weight[rows] = np.clip(weight[rows] - slope, -LIMIT, LIMIT, out=slope)
            used[rows] += n
    return weights, int(uses[2][0]), uses


def log_likelihood(weights: list[np.ndarray], text: np.ndarray, vocabulary: Vocabulary) -> float:
    """Summed log-probability of each word of a text (as buckets), given the words around it."""
    return float(log_likelihoods(weights, [text], vocabulary)[0])


def log_likelihoods(weights: list[np.ndarray], texts: list[np.ndarray], vocabulary: Vocabulary) -> np.ndarray:
    """``log_likelihood`` of several texts, with short ones scored together."""
    found = [log_chances(weights, line, vocabulary) for line in in_line((vocabulary.leaf[text] for text in texts), 4 * _BLOCK)]
    ends = np.cumsum([0, *(text.size for text in texts)])
    if not ends[-1]:
        return np.zeros(len(texts))
    chances = np.concatenate(found).astype(np.float64) + vocabulary.share[np.concatenate(texts)]
    sums = np.concatenate([[0.0], np.cumsum(chances)])
    return sums[ends[1:]] - sums[ends[:-1]]


def with_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``words``, the hash buckets of each text's words, and ``text_hash`` instead of the text.

    :func:`fit` and :func:`score` take texts or this; where both follow, a checkpoint of it spares splitting each text three times."""

    @F.arrow_udf("binary")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([words.tobytes() for words in buckets_of_all(texts, Buckets())], pa.binary())

    text = F.coalesce(text_col, F.lit(""))
    return docs.select(*[c for c in docs.columns if c != text_col], split(text).alias("words"), F.xxhash64(text).alias("text_hash"))


def _stored(words: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(text.as_buffer(), dtype=np.int32) for text in words)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield from _stored(batch["words"])


def passages(text: np.ndarray, count: int = 8, size: int = 128) -> np.ndarray:
    """At most ``count`` passages of ``size`` words, spread evenly over the whole text; shorter texts stay whole."""
    if text.size <= count * size:
        return text
    return np.concatenate([text[k:k + size] for k in np.linspace(0, text.size - size, count).astype(int)])


def pack(weights: list[np.ndarray], uses: list[np.ndarray]) -> Iterator[dict]:
    """Blocks of rows of the weights, with how often each row was used; blocks without use are left out."""
    for layer, (weight, used) in enumerate(zip(weights, uses)):
        rows = max(1, 16_384 // weight.shape[1])
        for start in range(0, len(weight), rows):
            if used[start:start + rows].any():
                yield {"layer": layer, "start": start, "uses": used[start:start + rows].astype(np.float64).tobytes(),
                       "weights": weight[start:start + rows].astype(np.float32).tobytes()}


BLOCK = pa.schema([("layer", pa.int32()), ("start", pa.int32()), ("uses", pa.binary()), ("weights", pa.binary())])


def mean_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block for all blocks of the same place: each row's mean, weighted by use, and its summed uses."""
    sums: dict[tuple[int, int], list[np.ndarray]] = {}
    for batch in batches:
        for block in batch.to_pylist():
            uses = np.frombuffer(block["uses"])
            weighted = np.frombuffer(block["weights"], dtype=np.float32).reshape(uses.size, -1) * uses[:, None]
            total = sums.setdefault((block["layer"], block["start"]), [np.zeros_like(uses), np.zeros_like(weighted)])
            total[0] += uses
            total[1] += weighted
    for (layer, start), (uses, weighted) in sums.items():
        mean = (weighted / np.maximum(uses, 1)[:, None]).astype(np.float32)
        yield pa.RecordBatch.from_pylist([{"layer": layer, "start": start, "uses": uses.tobytes(), "weights": mean.tobytes()}], schema=BLOCK)


def fit(docs: DataFrame, text_col: str = "text", first_docs: int = 1000) -> tuple[list[np.ndarray], Vocabulary]:
    """Count all documents' words and train the network on all documents.

    ``first_docs`` bounds the sample on which the driver trains the weights that all tasks start from: passages from
    all over that many texts. Each task then trains on all words of its documents, and Spark averages the tasks'
    weights in two steps, so that no task receives a block from every other one.
    """
    split = with_words(docs.select(text_col), text_col) if text_col in docs.columns else docs.select("words", "text_hash")
    texts = split.select("words")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for text in _texts(batches):
            np.add.at(counts, text, 1)
        bucket = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(counts[bucket])], names=["bucket", "n"])

    total = texts.mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[total["bucket"].to_numpy()] = total["n"].to_numpy()
    vocabulary = Vocabulary.of_counts(counts)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [passages(text) for text in _stored(batch["words"])]
            yield pa.RecordBatch.from_arrays([batch["order"], pa.array(words, pa.list_(pa.int32()))], names=["order", "words"])

    # the sample is chosen by hashes alone, so that only its own passages travel
    keyed = split.withColumnRenamed("text_hash", "order")
    chosen = keyed.select("order").distinct().orderBy("order").limit(first_docs)
    first = (keyed.join(F.broadcast(chosen), "order").select("order", "words").mapInArrow(sample, "order bigint, words array<int>")
             .groupBy("order").agg(F.min("words").alias("words")).orderBy("order").toArrow())
    start, _, _ = train(new_weights(), (vocabulary.leaf[words.values.to_numpy()] for words in first["words"]), vocabulary, size=512)

    def pass_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, _, uses = train(start, (vocabulary.leaf[text] for text in _texts(batches)), vocabulary)
        for block in pack(weights, uses):
            yield pa.RecordBatch.from_pylist([block], schema=BLOCK)

    columns = "layer int, start int, uses binary, weights binary"
    group = F.pmod(F.spark_partition_id(), F.lit(64))
    trained = texts.mapInArrow(pass_over, columns).withColumn("group", group)
    halfway = trained.repartition("layer", "start", "group").drop("group").mapInArrow(mean_blocks, columns)
    for block in halfway.repartition("layer", "start").mapInArrow(mean_blocks, columns).toArrow().to_pylist():
        used = np.frombuffer(block["uses"]) > 0  # rows that no text used stay as they are
        rows = block["start"] + np.flatnonzero(used)
        start[block["layer"]][rows] = np.frombuffer(block["weights"], dtype=np.float32).reshape(used.size, -1)[used]
    return start, vocabulary


def score(docs: DataFrame, model: tuple[list[np.ndarray], Vocabulary], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``log_likelihood`` (summed) and ``per_word`` (their ratio) of each whole text.

    Null, empty and blank texts have no words, a sum of 0 and a null ratio. Rows with null or repeated ids are scored like any other.
    """
    weights, vocabulary = model

    @F.arrow_udf("struct<n: bigint, total: double>")
    def of(texts: pa.Array) -> pa.Array:
        sizes, totals = [], []
        for words in batched(_stored(texts), 64):
            sizes += [w.size for w in words]
            totals += log_likelihoods(weights, words, vocabulary).tolist()
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(totals, pa.float64())], names=["n", "total"])

    split = with_words(docs.select(id_col, text_col), text_col) if text_col in docs.columns else docs
    return split.select(F.col(id_col), of(F.col("words")).alias("_score")).select(
        id_col, F.col("_score.n").alias("n_words"), F.col("_score.total").alias("log_likelihood"),
        F.when(F.col("_score.n") > 0, F.col("_score.total") / F.col("_score.n")).alias("per_word"))
