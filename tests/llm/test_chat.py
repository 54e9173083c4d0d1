"""Chat formatting: exact round trips, turn order and loss. All turns are made up for the tests."""

import hashlib
import random

from tidemark.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PARTS = ["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[/ROLE]", "[END]", "\\", "[\\INST]", "<\\\\/s>", "[", "<", "]", ">",
         "$1", "hi ", "\n", "é😀", "/INST]", "s>"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_any_text_is_read_back(spark):
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", "[/ROLE]x", "", None]),
             rng.choice([None, "".join(rng.choices(PARTS, k=rng.randrange(12)))])) for c in range(300) for t in range(rng.randrange(1, 6))]
    shuffled = rng.sample(rows, len(rows))
    got = {r["conv_id"]: r for r in chat.digests(chat.format_chats(spark.createDataFrame(shuffled, SCHEMA))).collect()}
    assert len(got) == 300
    for c in range(300):
        turns = [(r or "", t or "") for k, _, r, t in rows if k == c]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert got[c]["n_turns"] == len(turns)
        assert got[c]["turns_sha256"] == sha("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(learned), sha(learned))


def test_turn_order_and_segments(spark):
    order = {1: "user assistant user", 2: "system user assistant", 3: "assistant user", 4: "user user", 5: "system", 6: "user tool assistant"}
    rows = [(c, k, role, "x") for c, roles in order.items() for k, role in enumerate(roles.split())]
    got = {r["conv_id"]: r for r in chat.format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: r["disorder"] for c, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: 2, 6: 2}
    assert sorted(c for c, r in got.items() if r["in_order"]) == [1, 2]
    assert [tuple(s) for s in got[3]["segments"]] == [("<s>", False), ("x", True), ("</s>", False), ("[INST]", False), ("x", False), ("[/INST]", False)]


def test_odd_rows(spark):
    rows = [(1, None, "user", "last"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 3, None, None)]
    turns = spark.createDataFrame([(*r, 5) for r in rows], SCHEMA + ", segments int")
    got = {r["conv_id"]: r for r in chat.digests(chat.format_chats(turns)).collect()}
    assert got[1]["turns_sha256"] == sha("user\na\nuser\na\nuser\nlast\n")
    assert got[None]["n_turns"] == 1
    assert chat.format_chats(turns.limit(0)).count() == 0
