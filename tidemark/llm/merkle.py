"""Document fingerprints as Merkle trees: equal roots mean equal texts, differing branches show edits.

A text's lines are its paragraphs, runs of paragraphs are its sections, and the root covers the sections.
Each node's digest is taken over its children's digests. A section ends where a paragraph's digest says
so, not after a fixed number of paragraphs, so an inserted line changes one section only. Below each
paragraph hang hashes of its short phrases, one from every word on: by them two texts with changed
paragraphs can still be compared. Only SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A paragraph whose digest starts with this hexadecimal digit ends its section: one in 16 on average.
SECTION_END = "0"
PHRASE_WORDS = 3


def tree(text: Column) -> Column:
    """The tree of a text as a struct of ``root`` (a digest in hex), ``sections`` (``digest``, ``first``
    and ``last`` paragraph) and ``paragraphs`` (``digest`` and ``phrases``, distinct 64-bit hashes).
    A null text counts as empty, which is one empty paragraph."""
    # looking ahead takes no text, so the next phrase starts at the next word
    phrase = f"(?<![^ ])(?=([^ ]++(?: ++[^ ]++){{0,{PHRASE_WORDS - 1}}}))"
    paragraphs = F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda p: F.struct(
        F.sha2(p, 256).alias("digest"),
        F.array_distinct(F.transform(F.regexp_extract_all(p, F.lit(phrase), F.lit(1)), lambda w: F.xxhash64(w))).alias("phrases")))
    # each level is bound to a name once, so that it isn't computed again for every use
    return _bind(paragraphs, lambda low: _bind(_sections(low), lambda sections: F.struct(
        F.sha2(F.array_join(sections["digest"], ""), 256).alias("root"), sections.alias("sections"), low.alias("paragraphs"))))


def _bind(value: Column, use) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _sections(paragraphs: Column) -> Column:
    last = F.size(paragraphs) - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda k: (k == last) | F.get(paragraphs, k)["digest"].startswith(SECTION_END))
    return _bind(ends, lambda ends: F.transform(ends, lambda end, k: _bind(F.coalesce(F.get(ends, k - 1) + 1, F.lit(0)), lambda first: F.struct(
        F.sha2(F.array_join(F.slice(paragraphs, first + 1, end - first + 1)["digest"], ""), 256).alias("digest"),
        first.alias("first"), end.alias("last")))))


def likeness(left: Column, right: Column) -> Column:
    """How alike two texts are by their trees: 1 for equal roots, else the phrases they share as a
    part of those of the text that has more; 0 if they share none."""
    def shared(phrases: Column) -> Column:
        most = F.greatest(F.size(phrases["left"]), F.size(phrases["right"]), F.lit(1))
        return F.size(F.array_intersect(phrases["left"], phrases["right"])) / most

    phrases = [F.array_distinct(F.flatten(side["paragraphs"]["phrases"])).alias(name) for side, name in ((left, "left"), (right, "right"))]
    return F.when(left["root"] == right["root"], 1.0).otherwise(_bind(F.struct(*phrases), shared))


def _lacking(known: Column, found: Column) -> Column:
    """Places (``at``) of the digests in ``found`` that ``known`` lacks, each where it comes first.

    Sorting brings equal digests together, known ones in front, so the time stays near the length of both."""
    both = F.array_sort(F.concat(F.transform(known, lambda d: F.struct(d.alias("digest"), F.lit(-1).alias("at"))), found))
    return _bind(both, lambda rows: F.array_sort(F.filter(F.transform(rows, lambda row, k: F.when(
        (row["at"] >= 0) & F.coalesce(F.get(rows, k - 1)["digest"] != row["digest"], F.lit(True)), row["at"])), lambda at: at.isNotNull())))


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Positions (from 0) of the right text's paragraphs that the left text lacks; of repeated ones, the first.

    Goes down from the root: only sections that the left text lacks are searched. Paragraphs that were moved or
    removed aren't changed ones; exchange the texts to find the removed ones."""
    sections = _lacking(left["sections"]["digest"], F.transform(right["sections"], lambda s, k: F.struct(s["digest"].alias("digest"), k.alias("at"))))
    inside = F.flatten(F.transform(sections, lambda k: F.sequence(F.get(right["sections"], k)["first"], F.get(right["sections"], k)["last"])))
    found = F.transform(inside, lambda k: F.struct(F.get(right["paragraphs"], k)["digest"].alias("digest"), k.alias("at")))
    return F.when(left["root"] == right["root"], F.array().cast("array<int>")).otherwise(_lacking(left["paragraphs"]["digest"], found))


def compare_versions(versions: DataFrame, id_col: str = "doc_id", text_col: str = "text", edited_col: str = "edited",
                     next_col: str = "next") -> DataFrame:
    """Fingerprint texts with an edited version of each and compare both, and with another text.

    Returns ``id_col``, ``n_chars`` (code points), ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (roots of the trees), ``near_edited`` and ``near_next`` (see :func:`likeness`), and
    ``changed`` (see :func:`changed_paragraphs`). Null texts count as empty; null and
    repeated ids are rows like any other.
    """
    texts = {name: F.coalesce(F.col(c), F.lit("")) for name, c in (("text", text_col), ("edited", edited_col), ("next", next_col))}
    trees = versions.select(F.col(id_col).alias("_id"), F.length(texts["text"]).cast("bigint").alias("n_chars"),
                            F.sha2(texts["edited"], 256).alias("edited_sha256"), *(tree(t).alias(name) for name, t in texts.items()))
    own, edited, other = (F.col(c) for c in ("text", "edited", "next"))
    return trees.select(F.col("_id").alias(id_col), "n_chars", "edited_sha256", own["root"].alias("fingerprint"),
                        edited["root"].alias("edited_fingerprint"), likeness(own, edited).alias("near_edited"),
                        likeness(own, other).alias("near_next"), changed_paragraphs(own, edited).alias("changed"))
