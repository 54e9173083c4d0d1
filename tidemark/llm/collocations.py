"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Two passes over the texts. In the first, each block of texts sends counts of hashed phrases to the hash
partition that owns them. The owner merges them into a Misra-Gries summary with more counters than
its mass (all occurrences it was sent) divided by the threshold, so no phrase that reaches the threshold can
be missing, and tells every block which of its phrases may be frequent. In the second pass the
blocks count only those, by their words, and the counts are added up exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BREAKS = b".,;:!?\n\x0b\x0c\r"
BREAK = re.compile(b"[" + re.escape(BREAKS) + b"]")
# for each byte: 0 within a word, 1 a space between words, 2 an end of a piece
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(BREAKS)] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
MULTIPLIER = 0x9E3779B97F4A7C15  # odd, with well mixed bits
UNKNOWN_LANGUAGE = "und"


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums of them tell orders and positions apart."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def string_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each string: a polynomial of its bytes, computed for all strings at once."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[:ends[-1] if ends.size else 0]
    place = np.arange(data.size) - np.repeat(ends[:-1], np.diff(ends))
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, MULTIPLIER, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[place])])
    return mixed(sums[ends[1:]] - sums[ends[:-1]])


class Phrases(NamedTuple):
    """All phrases of some texts of one language: per length, the first word's index and a hash."""

    words: pa.StringArray  # the distinct words
    ids: np.ndarray  # the word at each position, as index into ``words``
    starts: list[np.ndarray]
    hashes: list[np.ndarray]


def phrases(text: bytes, language: str, longest: int) -> Phrases:
    """Every run of 1 to ``longest`` words within a piece of ``text``."""
    data = LOWER[np.frombuffer(text, np.uint8)]
    kinds = KINDS[data]
    inside = np.concatenate([[False], kinds == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - begins)]).astype(np.int32)
    letters = data[kinds == 0]
    words = pa.StringArray.from_buffers(begins.size, pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    piece = np.cumsum(kinds == 2)[begins] if begins.size else begins
    ids = words.indices.to_numpy()
    each = string_hashes(words.dictionary)[ids] if begins.size else np.empty(0, np.uint64)
    seed = string_hashes(pa.array([language]))
    starts, hashes = [], []
    for size in range(1, longest + 1):
        last = max(begins.size - size + 1, 0)
        start = np.flatnonzero(piece[:last] == piece[size - 1:size - 1 + last])
        total = np.repeat(seed, start.size)
        for k in range(size):
            total = mixed(total * np.uint64(MULTIPLIER) + each[start + k])
        starts.append(start)
        hashes.append(total)
    return Phrases(words.dictionary, ids, starts, hashes)


def portions(texts: pa.Table, longest: int, most_bytes: int) -> Iterator[tuple[str, Phrases]]:
    """Phrases of a block's texts, some megabytes of one language at a time.

    No phrase goes past the end of a piece, so long texts are cut there and lose none.
    """
    for language in texts["lang"].unique().to_pylist():
        own = texts.filter(pc.equal(texts["lang"], language))["text"]
        held: list[bytes] = []
        size = 0
        for scalar in own:
            text = scalar.as_buffer().to_pybytes() + b"\n"
            while text:
                end = BREAK.search(text, most_bytes - size)
                cut = end.end() if end else len(text)
                held.append(text[:cut])
                size += cut
                text = text[cut:]
                if size >= most_bytes:
                    yield language, phrases(b"".join(held), language, longest)
                    held, size = [], 0
        if held:
            yield language, phrases(b"".join(held), language, longest)


def add_counts(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and the sum of each one's counts (1 each unless given)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if keys.size else np.empty(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, keys.size))
    return keys[first], np.add.reduceat(counts, first) if keys.size else counts


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by at most ``error``."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = add_counts(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        if self.keys.size > self.capacity:
            # take the largest counter that finds no room from all, which costs that many occurrences
            # of each of more than ``capacity`` keys: over all merges fewer than mass / capacity
            excess = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            self.error += int(excess)
            kept = self.counts > excess
            self.keys, self.counts = self.keys[kept], self.counts[kept] - excess

    def frequent(self, threshold: int) -> np.ndarray:
        """Every key that occurred ``threshold`` times or more, with few others."""
        return self.keys[self.counts + self.error >= threshold]


SUMMARY = "part int, block int, mass bigint, keys binary, counts binary"
REPLY = "block int, part int, keys binary"
COUNTS = "lang string, phrase string, words int, count bigint"


def frequent_phrases(docs: DataFrame, threshold: int = 10, longest: int = 3, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang", block_bytes: int = 4 << 20,
                     part_bytes: int = 4 << 20) -> DataFrame:
    """Exact counts of every phrase of 1 to ``longest`` words that occurs ``threshold`` times or more.

    Returns ``lang, phrase, words, count``. Letters A-Z are lower-cased; the signs ``.,;:!?`` and line
    ends part a text into pieces, spaces and tabs a piece into words. Null languages count as
    ``und``, null texts as empty; repeated rows count each time. ``block_bytes`` of text make a block,
    and the phrases of ``part_bytes`` of text a hash partition; both bound a task's memory, not the result.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, parts = int(total // block_bytes + 1), int(total // part_bytes + 1)
    texts = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(blocks)).cast("int").alias("block"),
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.coalesce(text_col, F.lit("")).alias("text"))

    def owner(hashes: np.ndarray) -> np.ndarray:
        # the owning part in the upper half, the key there in the lower half
        return ((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))

    def summarise(block: pa.Table) -> pa.Table:
        seen = [add_counts(owner(np.concatenate(found.hashes))) for _, found in portions(block, longest, block_bytes)]
        keys, counts = add_counts(*map(np.concatenate, zip(*seen)))
        part = (keys >> np.uint64(32)).astype(np.int64)
        present, begins = np.unique(part, return_index=True)
        ends = np.append(begins[1:], keys.size)
        rows = [(int(p), block["block"][0].as_py(), int(counts[a:b].sum()), keys[a:b].astype("<u4").tobytes(), counts[a:b].astype("<u4").tobytes())
                for p, a, b in zip(present, begins, ends)]
        names = ["part", "block", "mass", "keys", "counts"]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)

    def choose(sent: pa.Table) -> pa.Table:
        summary = Summary(pc.sum(sent["mass"]).as_py() // threshold + 1)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for k, (keys, counts) in enumerate(zip(sent["keys"], sent["counts"]), 1):
            held.append((np.frombuffer(keys.as_buffer(), "<u4"), np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)))
            if k == sent.num_rows or sum(part.size for part, _ in held) > summary.capacity:
                summary.merge(*map(np.concatenate, zip(*held)))
                held = []
        frequent = np.sort(summary.frequent(threshold))
        replies = []
        for keys in sent["keys"]:
            own = np.frombuffer(keys.as_buffer(), "<u4")
            replies.append(own[np.isin(own, frequent, assume_unique=True)].tobytes())
        return pa.table([sent["block"], sent["part"], pa.array(replies, pa.binary())], names=["block", "part", "keys"])

    def count(block: pa.Table, replies: pa.Table) -> pa.Table:
        frequent = np.sort(np.concatenate([np.empty(0, np.uint64)] + [
            np.frombuffer(keys.as_buffer(), "<u4").astype(np.uint64) | np.uint64(part.as_py() << 32)
            for part, keys in zip(replies["part"], replies["keys"])]))
        counted = []
        for language, found in portions(block, longest, block_bytes) if frequent.size else []:
            for size, (start, hashes) in enumerate(zip(found.starts, found.hashes), 1):
                codes = owner(hashes)
                at = np.minimum(np.searchsorted(frequent, codes), frequent.size - 1)
                start = start[frequent[at] == codes]
                # number the phrases word by word: equal numbers are equal words, not equal hashes
                number, first = found.ids[start].astype(np.int64), start
                for k in range(1, size):
                    number = np.unique(number, return_inverse=True)[1] * len(found.words) + found.ids[start + k]
                _, first, counts = np.unique(number, return_index=True, return_counts=True)
                words = [found.words.take(pa.array(found.ids[start[first] + k])) for k in range(size)]
                phrase = pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]
                n = len(phrase)
                counted.append(pa.table([pa.array([language] * n, pa.string()), phrase, pa.array(np.full(n, size, np.int32)), pa.array(counts, pa.int64())],
                                        names=["lang", "phrase", "words", "count"]))
        empty = pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.string()), "words": pa.array([], pa.int32()), "count": pa.array([], pa.int64())})
        return pa.concat_tables([empty, *counted])

    blocked = texts.groupBy("block")
    replies = blocked.applyInArrow(summarise, SUMMARY).groupBy("part").applyInArrow(choose, REPLY)
    counted = blocked.cogroup(replies.groupBy("block")).applyInArrow(count, COUNTS)
    return (counted.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
            .where(F.col("count") >= threshold))


def word_totals(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, n``: the number of words of all texts of each language."""
    words = F.regexp_count(F.col(text_col), F.lit(r"[^ \t.,;:!?\n-\r]+"))
    return (docs.groupBy(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
            .agg(F.coalesce(F.sum(words), F.lit(0)).cast("bigint").alias("n")))


def best(rows: DataFrame, top: int, order: list[Column], groups: int) -> DataFrame:
    """The first ``top`` rows of each language, ranked. They are chosen within ``groups`` groups of phrases first,
    then within fewer, so no task sorts a whole language."""
    while True:
        group = F.pmod(F.xxhash64("phrase"), F.lit(groups))
        rows = rows.withColumn("rank", F.row_number().over(W.partitionBy("lang", group).orderBy(*order))).where(F.col("rank") <= top)
        if groups == 1:
            return rows
        groups = -(-groups // 256)


def collocations(docs: DataFrame, threshold: int = 10, longest: int = 3, top: int = 2000, covered: int = 50,
                 **settings) -> DataFrame:
    """The ``top`` collocations of each language, best first.

    A phrase of two to ``longest`` words that occurs ``a >= threshold`` times is cut in two where its score
    ``a * a / (l * r)``, in millionths rounded down, is lowest; ``l`` and ``r`` count the two parts and ties go to the
    shortest first part. Phrases are left out if a longer one that holds them has at least ``covered`` percent
    of their count. Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the language's words. Settings
    and odd rows as in :func:`frequent_phrases`; an empty table has no collocations.
    """
    columns = {k: v for k, v in settings.items() if k in ("text_col", "lang_col")}
    counts = frequent_phrases(docs, threshold, longest, **settings).checkpoint()
    found = counts.where("words > 1")
    part = counts.select("lang", "phrase", "count")

    cuts = (found.select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .select("*", F.expr("substring_index(phrase, ' ', k)").alias("left"))
            .select("*", F.expr("substring(phrase, length(left) + 2)").alias("right")))
    scored = (cuts.join(part.toDF("lang", "left", "l"), ["lang", "left"])
              .join(part.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("cast(a AS decimal(15,0)) * cast(a AS decimal(15,0)) * 1000000 div (cast(l AS decimal(15,0)) * cast(r AS decimal(15,0)))"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")))

    # every shorter phrase within a longer one, with the longer one's count
    words = F.split("phrase", " ")
    inner = (found.where("words > 2").select("lang", words.alias("w"), "words", "count")
             .select("lang", "w", "words", "count", F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
             .select("lang", "w", "size", "count", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("at"))
             .groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase")).agg(F.max("count").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.expr(f"longer IS NULL OR 100 * longer < {int(covered)} * cut.a"))
            .select("lang", "phrase", "cut.*"))
    ranked = best(kept, top, [F.desc("score"), F.desc("a"), F.asc("phrase")], groups=max(counts.rdd.getNumPartitions(), 1))
    return ranked.join(word_totals(docs, **columns), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))
