"""Exact byte-pair encoding and decoding, also of texts too long for one task to encode.

Ordinary texts are encoded whole. A long text is cut into pieces that are encoded in parallel, and
the pieces are joined in a tree: around each join a window is encoded again and grows until its
tokens agree with those of both sides. Then the joined tokens are exactly those of the whole text,
because whether two neighbouring tokens stand in an encoding doesn't depend on what lies further away.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabularies split texts into words, numbers, signs and spaces.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE: lines of a base64 token and its rank, the split pattern, and special tokens."""

    ranks: bytes
    split: str = BYTE_LEVEL_SPLIT
    special: tuple[tuple[str, int], ...] = (("<|endoftext|>", 50256),)

    @classmethod
    def read(cls, ranks_file: str) -> Vocabulary:
        return cls(Path(ranks_file).read_bytes())


@lru_cache(maxsize=4)
def load(vocabulary: Vocabulary) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The encoding, and for each id the token's bytes: how many, and whether the first begins a character."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    tokens = ranks | {name.encode(): k for name, k in vocabulary.special}
    sizes, begins = np.zeros(max(tokens.values()) + 1, dtype=np.int64), np.ones(max(tokens.values()) + 1, dtype=bool)
    for token, k in tokens.items():
        sizes[k], begins[k] = len(token), not 0x80 <= token[0] < 0xC0
    return tiktoken.Encoding("bytes", pat_str=vocabulary.split, mergeable_ranks=ranks, special_tokens=dict(vocabulary.special)), sizes, begins


class Tokens(NamedTuple):
    """Token ids, and where in the UTF-8 bytes of the whole text each token begins."""

    ids: np.ndarray
    starts: np.ndarray

    def part(self, begin: int, end: int | None = None) -> Tokens:
        return Tokens(self.ids[begin:end], self.starts[begin:end])


def encode_ids(vocabulary: Vocabulary, text: str) -> np.ndarray:
    return np.array(load(vocabulary)[0].encode(text, allowed_special="all"), dtype=np.int32)


def encode_part(vocabulary: Vocabulary, text: str, begin: int = 0) -> Tokens:
    ids = encode_ids(vocabulary, text)
    sizes = load(vocabulary)[1][ids]
    return Tokens(ids, begin + np.cumsum(sizes) - sizes)


def join(vocabulary: Vocabulary, text: bytes, left: Tokens, right: Tokens, window: int = 8) -> Tokens:
    """Tokens of two neighbouring parts of ``text`` as one, from the tokens of each part."""
    if not left.ids.size or not right.ids.size:
        return left if left.ids.size else right
    _, sizes, begins = load(vocabulary)
    while True:
        begin, end, agree = max(0, left.ids.size - window), min(right.ids.size, window), window // 2
        while begin and not begins[left.ids[begin]]:
            begin -= 1
        while end < right.ids.size and not begins[right.ids[end]]:
            end += 1
        start, stop = int(left.starts[begin]), int(right.starts[end - 1] + sizes[right.ids[end - 1]])
        middle = encode_part(vocabulary, text[start:stop].decode("utf-8"), start)
        if ((begin == 0 or np.array_equal(middle.ids[:agree], left.ids[begin:begin + agree]))
                and (end == right.ids.size or np.array_equal(middle.ids[-agree:], right.ids[end - agree:end]))):
            return Tokens(*map(np.concatenate, zip(left.part(0, begin), middle, right.part(end))))
        window *= 2


def join_all(vocabulary: Vocabulary, text: bytes, parts: list[Tokens]) -> Tokens:
    """Join neighbouring parts two by two until one is left."""
    while len(parts) > 1:
        parts = [join(vocabulary, text, *parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    return parts[0]


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *(r.size for r in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def _decoded(encoding: tiktoken.Encoding, rows: pa.ListArray) -> pa.Array:
    return pa.array([encoding.decode(row.values.to_pylist()) if row.is_valid else "" for row in rows], pa.string())


def encode(docs: DataFrame, ranks_file: str, text_col: str = "text", tokens_col: str = "tokens",
           piece_chars: int = 1 << 16, decoded_col: str | None = None) -> DataFrame:
    """Add ``tokens_col``, the token ids of each whole text, exactly as encoding it at once gives.

    Texts of more than ``piece_chars`` code points are encoded in pieces by several tasks. A null text
    has no tokens; a column named ``tokens_col`` is replaced. No special tokens are added, but their
    strings in a text become them. ``ranks_file`` is read by the driver only. ``decoded_col`` names a column for
    what :func:`decode` makes of the ids; in the same pass, it needs no second Python process a task.
    """
    vocabulary = Vocabulary.read(ranks_file)
    keep = [c for c in docs.columns if c not in (tokens_col, decoded_col)]
    docs = docs.select(*keep)
    long = F.coalesce(F.length(text_col) > piece_chars, F.lit(False))

    def result(rows: list[np.ndarray]) -> pa.Array:
        ids = _lists(rows)
        decoded = _decoded(load(vocabulary)[0], ids) if decoded_col else pa.nulls(len(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def whole(texts: pa.Array) -> pa.Array:
        return result([encode_ids(vocabulary, t.as_py() or "") for t in texts])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                start = 0
                for begin in range(0, len(text), piece_chars):
                    piece = text[begin:begin + piece_chars]
                    yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([start]), pa.array([piece])], names=["key", "start", "piece"])
                    start += len(piece.encode())

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([start]), _lists([encode_ids(vocabulary, piece)])],
                                                 names=["key", "start", "ids"])

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def joined(texts: pa.Array, parts: pa.Array) -> pa.Array:
        rows = []
        for text, pieces in zip(texts, parts):
            tokens = []
            for piece in pieces:
                ids = piece["ids"].values.to_numpy(zero_copy_only=False)
                sizes = load(vocabulary)[1][ids]
                tokens.append(Tokens(ids, piece["start"].as_py() + np.cumsum(sizes) - sizes))
            rows.append(join_all(vocabulary, text.as_py().encode(), tokens).ids)
        return result(rows)

    # the key is fixed by the checkpoint, so recomputed tasks agree on it
    held = docs.where(long).select(F.monotonically_increasing_id().alias("key"), F.struct(*keep).alias("doc")).checkpoint()
    pieces = (held.select("key", f"doc.{text_col}").mapInArrow(cut, "key bigint, start bigint, piece string")
              .repartition("key", "start")
              .mapInArrow(encode_pieces, "key bigint, start bigint, ids array<int>")
              .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("parts")))
    # without coalesce, Spark would encode anew within each Python function that takes the tokens
    none = F.array().cast("array<int>")

    def columns(found: Column) -> list[Column]:
        return [F.coalesce(found["ids"], none).alias(tokens_col), *([found["decoded"].alias(decoded_col)] if decoded_col else [])]

    from_pieces = held.join(pieces, "key").select("doc.*", *columns(joined(F.col(f"doc.{text_col}"), F.col("parts"))))
    return docs.where(~long).select("*", *columns(whole(F.col(text_col)))).unionByName(from_pieces)


def decode(docs: DataFrame, ranks_file: str, tokens_col: str = "tokens", decoded_col: str = "decoded") -> DataFrame:
    """Add ``decoded_col``, the text of the token ids, special tokens included; null ids give an empty text."""
    vocabulary = Vocabulary.read(ranks_file)

    @F.arrow_udf("string")
    def text(tokens: pa.Array) -> pa.Array:
        return _decoded(load(vocabulary)[0], tokens)

    return docs.withColumn(decoded_col, text(F.col(tokens_col)))
