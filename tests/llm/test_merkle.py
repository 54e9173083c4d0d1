"""Merkle fingerprints: equality, likeness and the place of edits."""

import hashlib
import random

from tidemark.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(text):
    sections, run = [], ""
    for digest in map(sha, text.split("\n")):
        run += digest
        if digest[0] == "0":
            sections.append(sha(run))
            run = ""
    return sha("".join(sections + ([sha(run)] if run else [])))


def plain_likeness(left, right):
    def phrases(text):
        lines = [[w for w in line.split(" ") if w] for line in text.split("\n")]
        # a phrase keeps the spaces between its words; the texts compared this way have single ones
        return {" ".join(words[k:k + 3]) for words in lines for k in range(len(words))}

    a, b = phrases(left), phrases(right)
    return 1.0 if left == right else len(a & b) / max(len(a), len(b), 1)


def plain_changes(left, right):
    known, places = set(left.split("\n")), []
    for k, line in enumerate(right.split("\n")):
        if line not in known:
            places.append(k)
            known.add(line)
    return places


def test_roots_likeness_and_changes(spark):
    lines = [" ".join(f"w{k}x{i}" for i in range(6)) for k in range(50)]
    text = "\n".join(lines)
    edited = "\n".join([*lines[:20], "another line of six words here", *lines[21:]])
    longer = text + "\nmore"
    cases = {1: (text, edited, [20]), 2: (text, text, []), 3: (text, longer, [50]), 4: (None, "", []), 5: ("a  b", "a b", [0]),
             6: ("", "x", [0]), None: ("é\n", "é", []), 7: (longer, text, [])}
    rows = [(k, a, b, "unrelated words only", "clash") for k, (a, b, _) in cases.items()]
    got = merkle.compare_versions(spark.createDataFrame(rows, "doc_id bigint, text string, edited string, next string, fingerprint string"))
    for row in got.collect():
        a, b, changed = cases[row["doc_id"]]
        assert (row["fingerprint"], row["edited_fingerprint"], row["edited_sha256"]) == (plain_root(a or ""), plain_root(b), sha(b))
        assert row["changed"] == changed and row["n_chars"] == len(a or "")
        assert (row["near_edited"] == 1.0) == (plain_root(a or "") == plain_root(b)) or row["doc_id"] is None
        assert row["near_next"] == 0.0
    by = {r["doc_id"]: r for r in got.collect()}
    assert by[1]["near_edited"] == 0.98
    assert got.limit(0).count() == 0


def test_an_inserted_word_changes_only_phrases_around_it(spark):
    words = [f"w{k}" for k in range(300)]
    text, front, middle = " ".join(words), " ".join(["new", *words]), " ".join([*words[:150], "new", *words[151:]])
    got = merkle.compare_versions(spark.createDataFrame([(1, text, front, middle)], "doc_id bigint, text string, edited string, next string")).first()
    assert 0.99 < got["near_edited"] < 1 and 0.98 < got["near_next"] < 1


def test_an_inserted_line_is_the_only_change(spark):
    lines = [f"line {k} of this text" for k in range(500)]
    text, front, middle = "\n".join(lines), "\n".join(["new", *lines]), "\n".join([*lines[:200], "new", *lines[200:]])
    docs = spark.createDataFrame([(1, text, front), (2, text, middle)], "doc_id bigint, text string, edited string")
    got = docs.select("doc_id", merkle.tree(docs.text).alias("a"), merkle.tree(docs.edited).alias("b"))
    rows = {r["doc_id"]: r for r in got.select("*", merkle.changed_paragraphs(got.a, got.b).alias("changed")).collect()}
    assert (rows[1]["changed"], rows[2]["changed"]) == ([0], [200])
    for row in rows.values():
        a, b = ({s["digest"] for s in row[c]["sections"]} for c in "ab")
        assert len(a) > 15 and len(b - a) <= 2


def test_equal_to_plain_comparison(spark):
    rng = random.Random(3)

    def text():
        return "\n".join(" ".join(rng.choices("abcd", k=rng.randrange(4))) for _ in range(rng.randrange(60)))

    rows = [(k, text(), text(), text()) for k in range(150)]
    got = merkle.compare_versions(spark.createDataFrame(rows, "doc_id bigint, text string, edited string, next string")).collect()
    for row in got:
        _, own, edited, other = rows[row["doc_id"]]
        assert row["fingerprint"] == plain_root(own) and row["changed"] == plain_changes(own, edited)
        assert (row["near_edited"], row["near_next"]) == (plain_likeness(own, edited), plain_likeness(own, other))
