"""Toxic texts by multiple-instance learning: labels per document, scores per sentence.

Only whole documents are labelled, but usually a few sentences make one toxic. A logistic model
scores each sentence by its words; a document is toxic unless every sentence is clean, which is the
noisy-or of the sentence scores. The model is fitted so that the noisy-or matches the document
labels, and its sentence scores then show where the offence is.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
FEATURES = 1 << 18
STEM_CHARS = 6
# Words remembered per task; the memory is emptied when it is full.
_REMEMBERED = 1 << 20


def word_features(word: str) -> tuple[int, int]:
    """Hashed features of a lower-case word: itself and its beginning, which inflected forms share."""
    return (zlib.crc32(word.encode("utf-8", "surrogatepass")) % FEATURES,
            zlib.crc32(b"\0" + word[:STEM_CHARS].encode("utf-8", "surrogatepass")) % FEATURES)


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words' features."""

    weights: np.ndarray
    bias: float

    def sentence_odds(self, text: str, known: dict[str, float]) -> list[float]:
        """Log-odds of each sentence of ``text``; ``known`` remembers the weights of words."""
        odds = []
        for sentence in SENTENCE.findall(text):
            total = self.bias
            for word in set(WORD.findall(sentence.lower())):
                weight = known.get(word)
                if weight is None:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    a, b = word_features(word)
                    weight = known[word] = float(self.weights[a] + self.weights[b])
                total += weight
            odds.append(total)
        return odds


def telling_features(in_toxic: np.ndarray, in_clean: np.ndarray, n_toxic: int, n_clean: int, least: float = 4.0) -> np.ndarray:
    """Which features occur in clearly more (or fewer) toxic than clean documents, by ``least``
    standard errors, given the documents that have each. The rest are mostly rare words, by which a
    model would learn texts by heart."""
    n_toxic, n_clean = max(n_toxic, 1), max(n_clean, 1)
    share = (in_toxic + in_clean) / (n_toxic + n_clean)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_toxic + 1 / n_clean))
    return np.abs(in_toxic / n_toxic - in_clean / n_clean) >= least * error


def fit_noisy_or(features: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray,
                 steps: int = 300, rate: float = 0.15, decay: float = 1e-5, toxic_weight: float = 0.3) -> SentenceModel:
    """Fit sentence weights to document labels by full-batch Adam.

    ``features[k]`` occurs in sentence ``sentence[k]``, sentence ``s`` belongs to ``document[s]``
    and ``toxic`` is 0 or 1 per document; the toxic ones together weigh ``toxic_weight`` of 1. With
    ``z`` a sentence's log-odds, a document is clean with probability
    ``exp(-sum(log(1 + exp(z))))``. Without both labels present every score stays near 0.
    """
    weights, bias = np.zeros(FEATURES, dtype=np.float32), -7.0
    if not toxic.any() or toxic.all():
        return SentenceModel(weights, bias)
    used, column = np.unique(features, return_inverse=True)
    value = np.append(np.zeros(used.size), bias)
    balance = np.where(toxic == 1, toxic_weight / toxic.mean(), (1 - toxic_weight) / (1 - toxic.mean())) / toxic.size
    first, second = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        odds = value[-1] + np.bincount(sentence, value[column], minlength=document.size)
        doubt = np.bincount(document, np.logaddexp(0, odds), minlength=toxic.size)
        slope = balance * np.where(toxic == 1, -1 / np.expm1(np.clip(doubt, 1e-6, 500)), 1.0)
        pull = slope[document] / (1 + np.exp(-np.clip(odds, -500, 500)))
        gradient = np.append(np.bincount(column, pull[sentence], minlength=used.size) + decay * value[:-1], pull.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights[used] = value[:-1]
    return SentenceModel(weights, float(value[-1]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        fit_docs: int = 6000) -> SentenceModel:
    """Fit the model on labelled documents: at most ``fit_docs`` of them, up to half of them toxic.

    The sample is chosen by a hash of the id, so reruns agree. Null labels and ids are ignored, and
    a null text is empty.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_toxic")).where("_id IS NOT NULL")
    order = [F.xxhash64("_id"), F.col("_id")]
    chosen = (known.where("_toxic = 1").orderBy(*order).limit(fit_docs // 2)
              .union(known.where("_toxic = 0").orderBy(*order).limit(fit_docs - fit_docs // 2)))

    # at most fit_docs rows are broadcast, so documents are filtered where they are read
    sample = (docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "_id").select("text", F.col("_toxic").alias("toxic")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, FEATURES + 1), dtype=np.int64)  # the last column counts the documents
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(WORD.findall(text.lower()))
                found[toxic, list({f for w in words for f in word_features(w)} | {FEATURES})] += 1
        seen = np.flatnonzero(found.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, found[:, seen])], names=["feature", "clean", "toxic"])

    counts = (sample.mapInArrow(count, "feature bigint, clean bigint, toxic bigint").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    found = np.zeros((2, FEATURES + 1))
    found[:, counts["feature"].to_numpy()] = counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    telling = telling_features(found[1, :-1], found[0, :-1], int(found[1, -1]), int(found[0, -1]))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[sorted({f for w in set(WORD.findall(s.lower())) for f in word_features(w) if telling[f]}) for s in SENTENCE.findall(t)]
                    for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([[len(s) for s in r] for r in rows], pa.list_(pa.int32())),
                 pa.array([[f for s in r for f in s] for r in rows], pa.list_(pa.int32()))], names=["toxic", "sizes", "features"])

    table = sample.mapInArrow(parts, "toxic int, sizes array<int>, features array<int>").toArrow()
    sizes, features = (table[c].combine_chunks() for c in ("sizes", "features"))
    number = sizes.value_lengths().to_numpy(zero_copy_only=False)
    per_sentence = sizes.flatten().to_numpy(zero_copy_only=False)
    return fit_noisy_or(features.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(per_sentence.size), per_sentence),
                        np.repeat(np.arange(number.size), number), table["toxic"].to_numpy())


def score(docs: DataFrame, model: SentenceModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``offending``.

    ``offending`` lists the sentences that are themselves at or above the threshold, or else, in a
    toxic document, the worst one: ``start`` and ``length`` in code points, and ``score``. A null or
    wordless text scores 0 or close to it. Columns of these names are replaced.
    """
    @F.pandas_udf("score double, offending array<struct<start int, length int, score double>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        known: dict[str, float] = {}
        scores, found = [], []
        for text in texts:
            odds = np.array(model.sentence_odds(text or "", known))
            total = float(-np.expm1(-np.logaddexp(0, odds).sum()))
            scores.append(min(max(total, 0.0), 1.0))
            spans = []
            if total >= threshold:
                chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                worst = set(np.flatnonzero(chance >= threshold).tolist()) or {int(chance.argmax())}
                spans = [{"start": m.start(), "length": m.end() - m.start(), "score": float(chance[k])}
                         for k, m in enumerate(SENTENCE.finditer(text)) if k in worst]
            found.append(spans)
        return pd.DataFrame({"score": scores, "offending": found})

    keep = [c for c in docs.columns if c not in ("score", "predicted", "offending")]
    return (docs.withColumn("_toxicity", of(F.col(text_col)))
            .select(*keep, "_toxicity.score", F.expr(f"int(_toxicity.score >= {threshold})").alias("predicted"), "_toxicity.offending"))
