"""Exact encoding and decoding with SentencePiece models that merge pairs (BPE).

A text is encoded from left to right. Each prefix of it has an encoding of its own, of which only the last
token is stored: an automaton gives the pieces that end there, and exactly one of them is compatible with the last
token of the prefix before it, which means that the two stay apart when merged on their own. Reading
the stored tokens from the end of the text gives its ids. The work grows in proportion to the text's length.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space within pieces
UNKNOWN = -1


class PrefixTable:
    """Encodes texts by the last token of each of their prefixes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p = self.processor
        normal = [k for k in range(len(p)) if not (p.is_control(k) or p.is_unknown(k) or p.is_byte(k) or p.is_unused(k))]
        self.ids = {p.id_to_piece(k): k for k in normal}
        self.pieces = {k: piece for piece, k in self.ids.items()}
        self.sizes = {k: len(piece) for piece, k in self.ids.items()}
        self.every = len(p)
        self.scores = {piece: p.get_score(k) for piece, k in self.ids.items()}
        self.bytes = [p.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        self.ends = np.array([p.bos_id()], "<i4").tobytes(), np.array([p.eos_id()], "<i4").tobytes()
        self.compatible: dict[int, bool] = {}  # by left id * number of ids + right id
        self.parts: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.halves: dict[str, tuple[str, str]] = {}  # by piece: the pair that it is merged from
        self.automaton = ahocorasick.Automaton()
        for piece, k in self.ids.items():
            if self.merged(piece) == [piece]:  # other pieces never come out of merging
                self.automaton.add_word(piece, (k, len(piece)))
        self.left = {k: self.edge(piece, 0) for piece, k in self.ids.items()}
        self.right = {k: self.edge(piece, 1) for piece, k in self.ids.items()}
        self.automaton.make_automaton()
        self.part = self.independent_parts()

    def independent_parts(self) -> re.Pattern:
        """Matches parts of a text between which no piece reaches: words, and runs of signs that join nothing."""
        joining = "".join(sorted({c for piece in self.ids if len(piece) > 1 for c in piece} - {SPACE}))
        letters = re.escape(joining) if joining else r"\0"
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        word = f"[{letters}{SPACE}]+" if inner else f"{SPACE}*[{letters}]+|{SPACE}+"
        return re.compile(f"{word}|[^{letters}{SPACE}]+")

    def merged(self, text: str) -> list[str]:
        """``text`` with its best pair of neighbours merged again and again, leftmost first: for short texts."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            k = min(pairs)[1]
            if len(parts) == 2:
                self.halves[text] = parts[0], parts[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def formed(self, piece: str) -> float:
        """When merging forms ``piece``, as the lowest score it had to wait for."""
        halves = self.halves.get(piece)
        return min(self.scores[piece], *map(self.formed, halves)) if halves else float("inf")

    def edge(self, piece: str, side: int) -> list[tuple[str, float, float]] | None:
        """The parts that lie at one end of ``piece`` while it is merged, each with the scores between which it is there.

        None if two of them come at equal scores, so that the order of merging follows from places as well."""
        until, parts = float("-inf"), []
        while True:
            since = self.formed(piece)
            if since == until:
                return None
            parts.append((piece, since, until))
            if piece not in self.halves:
                return parts
            until, piece = since, self.halves[piece][side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens gives these two again: no part at the end of the left one
        meets a part at the start of the right one with which it would be merged first."""
        ends, starts = self.right[left], self.left[right]
        if ends is None or starts is None:
            pair = [self.pieces[left], self.pieces[right]]
            return self.merged("".join(pair)) == pair
        return not any(a + b in self.scores and until_a < min(self.scores[a + b], since_a, since_b) >= until_b
                       for a, since_a, until_a in ends for b, since_b, until_b in starts)

    def encode_part(self, text: str) -> bytes:
        last = [UNKNOWN] * (len(text) + 1)  # by length of the prefix
        compatible, every, sizes = self.compatible, self.every, self.sizes
        for end, (token, size) in self.automaton.iter(text):
            end += 1
            if last[end] == UNKNOWN:
                before = last[end - size]
                if before != UNKNOWN:
                    pair = before * every + token
                    if pair not in compatible:
                        compatible[pair] = self.stay_apart(before, token)
                    if not compatible[pair]:
                        continue
                last[end] = token
        ids, end = [], len(text)
        while end:
            token = last[end]
            if token == UNKNOWN:
                ids.extend(self.bytes[b] for b in reversed(text[end - 1].encode()))
                end -= 1
            else:
                ids.append(token)
                end -= sizes[token]
        ids.reverse()
        return array("i", ids).tobytes()

    def recall(self, part: str) -> bytes:
        ids = self.older.get(part) or self.encode_part(part)
        if len(part) <= 64:
            self.parts[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers, with those of begin and end."""
        if text:
            text = (SPACE + text).replace(" ", SPACE)
        parts = self.part.findall(text)
        found = [ids or self.recall(part) for part, ids in zip(parts, map(self.parts.get, parts))]
        return b"".join((self.ends[0], *found, self.ends[1]))

    def forget(self, most: int = 1 << 18) -> None:
        """Bound what is remembered between texts; parts met lately stay."""
        if len(self.parts) > most:
            self.older, self.parts = self.parts, {}
        if len(self.compatible) > 4 * most:
            self.compatible.clear()


@lru_cache(maxsize=2)
def load(model: bytes) -> PrefixTable:
    return PrefixTable(model)


@lru_cache(maxsize=2)
def load_processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def encode(docs: DataFrame, model_file: str, text_col: str = "text", tokens_col: str = "tokens") -> DataFrame:
    """Add ``tokens_col``, the ids of each whole text between the begin and end ids, as the model's library gives them.

    A null text is encoded like an empty one: begin and end only. A column named ``tokens_col`` is replaced; repeated
    rows stay. ``model_file`` is read by the driver only.
    """
    model = Path(model_file).read_bytes()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        table = load(model)
        rows = []
        for text in texts.to_pylist():
            rows.append(table.encode(text or ""))
            table.forget()
        ends = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    # without coalesce, Spark would encode anew within each Python function that takes the tokens
    return docs.withColumn(tokens_col, F.coalesce(ids(F.col(text_col)), F.array().cast("array<int>")))


def decode(docs: DataFrame, model_file: str, tokens_col: str = "tokens", decoded_col: str = "decoded") -> DataFrame:
    """Add ``decoded_col``, the text of the ids; null ids give an empty text."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def text(tokens: pa.Array) -> pa.Array:
        processor = load_processor(model)
        return pa.array([processor.decode(row.values.to_pylist()) if row.is_valid else "" for row in tokens], pa.string())

    return docs.withColumn(decoded_col, text(F.col(tokens_col)))


def encode_and_decode(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``packed``, the ids of :func:`encode` as little-endian 32-bit integers, and ``decoded``, their text.

    Both come from one pass in Python, so the ids of a large table never leave it as lists. Columns of these
    names are replaced; null texts and repeated rows as in :func:`encode`."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("struct<packed: binary, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        table = load(model)
        packed, decoded = [], []
        for text in texts.to_pylist():
            packed.append(table.encode(text or ""))
            decoded.append(table.processor.decode(np.frombuffer(packed[-1], "<i4").tolist()))
            table.forget()
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(decoded, pa.string())], ["packed", "decoded"])

    result = both(F.col(text_col))
    return docs.withColumns({"packed": result["packed"], "decoded": result["decoded"]})
