"""Chat formatting: a state machine over roles, a declarative template, and a loss mask.

A template gives the marks around each role's text and says which role may follow which. Walking
through a conversation's roles shows whether the turns are in order. The formatted conversation is a
list of text segments, each with a flag that says whether a model is trained to produce it. Marks that
occur inside a text are escaped, so no text can end its own turn or begin another one, and the
conversation can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"
# The state after a turn out of order; no role has this name.
BROKEN = "\0"


@dataclass(frozen=True)
class Template:
    """``marks``: the strings before and after each role's text. ``other``: the marks around the name
    of any other role, and the one after its text. ``follows``: the roles that may come after a role,
    or at the ``start``. ``ends``: the roles that may come last. ``learned``: the roles whose texts carry
    loss. Marks need two characters at least, and none may contain another or begin as another ends."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[END]")
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("user", "assistant")
    learned: tuple[str, ...] = ("assistant",)

    def pattern(self, slashes: str) -> Column:
        """Matches a mark with ``slashes`` after its first character."""
        marks = [*(m for pair in self.marks.values() for m in pair), *self.other]
        return F.lit("|".join(f"(?<={re.escape(m[0])}){slashes}(?={re.escape(m[1:])})" for m in marks))

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of each mark, escaped or not."""
        return F.regexp_replace(text, self.pattern(r"\\*+"), F.lit(r"$0\\"))

    def unescape(self, text: Column) -> Column:
        """Take one backslash away from each escaped mark."""
        marks = [*(m for pair in self.marks.values() for m in pair), *self.other]
        return F.regexp_replace(text, F.lit("|".join(rf"(?<={re.escape(m[0])})\\(?=\\*+{re.escape(m[1:])})" for m in marks)), F.lit(""))


def format_chats(turns: DataFrame, template: Template = Template(), id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``id_col``, ``segments`` (``text``, ``loss``), ``in_order`` and ``disorder``.

    Turns are sorted by number, null numbers last, then by role and text; repeated rows stay. A null
    role or text is empty. ``in_order`` says whether the roles pass the template's state machine, and
    ``disorder`` is the position (from 1) of the first turn that doesn't, or one past the last turn if
    the end comes too early, else null. Such conversations are formatted all the same. Rows with a
    null id form one conversation. The segments joined together are the training text.
    """
    rows = turns.select(F.col(id_col).alias("_id"), F.struct(
        F.col(turn_col).isNull().alias("unnumbered"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("_turn"))
    chats = rows.groupBy("_id").agg(F.sort_array(F.collect_list("_turn")).alias("turns"))

    def segments(turn: Column) -> Column:
        role, (name, name_end, close) = turn["role"], map(F.lit, template.other)
        before, after = F.concat(name, template.escape(role), name_end), close
        for known, (opening, closing) in template.marks.items():
            before = F.when(role == known, F.lit(opening)).otherwise(before)
            after = F.when(role == known, F.lit(closing)).otherwise(after)
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in (
            (before, F.lit(False)), (template.escape(turn["text"]), role.isin(*template.learned)), (after, F.lit(False)))))

    moves = [f"{a}>{b}" for a, roles in template.follows.items() for b in roles]
    # the state is the last role, or BROKEN from the first turn out of order on; passed counts the turns before that
    walk = F.aggregate(
        "turns", F.struct(F.lit(START).alias("state"), F.lit(0).alias("passed")),
        lambda at, turn: F.when(F.concat(at["state"], F.lit(">"), turn["role"]).isin(*moves), F.struct(
            turn["role"].alias("state"), (at["passed"] + 1).alias("passed"))).otherwise(F.struct(
                F.lit(BROKEN).alias("state"), at["passed"].alias("passed"))))
    ended = F.col("walk.state").isin(*template.ends)
    return chats.withColumn("walk", walk).select(
        F.col("_id").alias(id_col), F.flatten(F.transform("turns", segments)).alias("segments"), ended.alias("in_order"),
        F.when(~ended, F.col("walk.passed") + 1).alias("disorder"))


def read_back(text: Column, template: Template = Template()) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation."""
    name, name_end, close = map(re.escape, template.other)
    kinds = {role: tuple(map(re.escape, pair)) for role, pair in template.marks.items()}
    named = f"{name}(.*?){name_end}"
    whole = "|".join([*(f"{a}.*?{b}" for a, b in kinds.values()), f"{named}.*?{close}"])

    def turn(match: Column) -> Column:
        role = template.unescape(F.regexp_extract(match, f"(?s)^{named}", 1))
        inner = F.regexp_extract(match, f"(?s)^{named}(.*){close}$", 2)
        for known, (opening, closing) in kinds.items():
            own = match.startswith(template.marks[known][0])
            role = F.when(own, F.lit(known)).otherwise(role)
            inner = F.when(own, F.regexp_extract(match, f"(?s)^{opening}(.*){closing}$", 1)).otherwise(inner)
        return F.struct(role.alias("role"), template.unescape(inner).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(f"(?s){whole}"), F.lit(0)), turn)


def digests(chats: DataFrame, template: Template = Template(), id_col: str = "conv_id") -> DataFrame:
    """Counts and digests of formatted conversations, all taken from their segments.

    ``n_turns`` and ``turns_sha256`` (role, newline, text, newline per turn) come from reading the joined
    text back, ``loss_chars`` and ``loss_sha256`` from the unescaped segments that carry loss.
    """
    text = F.array_join("segments.text", "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    turns = (chats.withColumn("formatted", text).withColumn("learned", F.array_join(learned, ""))
             .withColumn("turns", read_back(F.col("formatted"), template)))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        id_col, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "in_order", "disorder")
