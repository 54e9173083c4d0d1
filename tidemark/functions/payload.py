"""Decoding and parsing of message payloads.

Payloads are UTF-8 JSON text. Parsing applies a fixed schema with ``from_json`` in its
permissive mode: a field of the wrong kind becomes NULL while the other fields survive, and
a payload that is not a JSON object (NULL, empty, truncated, a top-level array, junk) yields
NULL in every field.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(column: str | Column) -> Column:
    """Binary to UTF-8 text; bytes are kept exactly and NULL stays NULL."""
    return F.col(column).cast("string") if isinstance(column, str) else column.cast("string")


def _quoted_member(text: Column, name: str) -> Column:
    # The member's value starts with a quote: it was sent as a JSON string.
    return text.rlike(r'"' + name + r'"\s*:\s*"')


# A JSON number token (or the non-standard NaN / Infinity tokens) as the member's value.
_NUMBER_TOKEN = r"(-?(?:[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity))\s*[,}]"
# How the JSON reader renders a non-integer number read into a text field, and the longest such text.
_RENDERED_FLOAT = r'^"?-?(NaN|Infinity)"?$|^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$'
_LONGEST_FLOAT = 24


def _literal_number(text: Column, name: str, value: Column) -> Column:
    """The literal token text of a number read into a text field.

    The reader keeps integers as written but renders other numbers through a double
    (``1e3`` -> ``1000.0``, ``553.830`` -> ``553.83``, ``NaN`` -> ``"NaN"``). For those values
    the token is taken from the payload itself: the first number token under the member's name
    that equals the value. Where there are several, nested values are blanked out first.
    """
    number = F.replace(value, F.lit('"'), F.lit("")).try_cast("double")

    def equal(source: Column) -> Column:
        tokens = F.regexp_extract_all(source, F.lit(r'"' + name + r'"\s*:\s*' + _NUMBER_TOKEN), F.lit(1))
        return F.filter(tokens, lambda t: t.try_cast("double") == number)

    token = F.get(F.transform(F.array(equal(text)), lambda found: F.when(
        F.size(found) > 1, F.get(equal(_top_level(text)), F.lit(0))).otherwise(F.get(found, F.lit(0)))), F.lit(0))
    rendered = (F.octet_length(value) <= _LONGEST_FLOAT) & value.rlike(_RENDERED_FLOAT)
    return F.when(rendered, F.coalesce(token, value)).otherwise(value)


# An object or array inside another one that holds no further ones; braces within strings don't count.
_INNERMOST = r'(?<=[:,\[]\s{0,20})(?:\{(?:[^{}\[\]"]|"(?:[^"\\]|\\.)*+")*+\}|\[(?:[^{}\[\]"]|"(?:[^"\\]|\\.)*+")*+\])'


def _top_level(text: Column) -> Column:
    """The text of a JSON object with null for every nested object or array, innermost first."""
    levels = F.sequence(F.lit(1), F.regexp_count(text, F.lit(r"[{\[]")))
    return F.aggregate(levels, text, lambda rest, _: F.regexp_replace(rest, F.lit(_INNERMOST), F.lit("null")))


# Single quotes are not JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false"}
# A member name that no payload can know.
END = f"end-{secrets.token_hex(16)}"


def _read_wrapped(text: Column, schema: T.DataType) -> Column:
    """``text`` read as the first member (``payload``) of an object whose second member is ``END``.

    A JSON reader stops after the first value and ignores what follows. Here it must also reach the second member, so
    text after the payload makes the whole unreadable; further members are only looked for where the text could hold
    some. The second member's name is drawn at random, so no payload can close the object itself.
    """
    wrapped = F.concat(F.lit('{"payload":'), text, F.lit(f',"{END}":1}}'))
    outer = T.StructType([T.StructField("payload", schema), T.StructField(END, T.IntegerType())])
    alone = F.when(text.rlike(r"\}\s*,"), F.size(F.json_object_keys(wrapped)) == 2).otherwise(True)
    is_object = text.startswith("{") | text.rlike(r"^\s*\{")
    return F.from_json(F.when(is_object & alone, wrapped), outer, JSON_OPTIONS)


def _whole(read: Column) -> Column:
    return F.when(read[END] == 1, read["payload"])


def parse_object(text: Column, schema: T.DataType) -> Column:
    """``text`` parsed under ``schema`` if it is exactly one JSON object, else NULL."""
    # as the argument of a function the JSON is read once, though two of its members are used
    return F.get(F.transform(F.array(_read_wrapped(text, schema)), _whole), F.lit(0))


def parse_payload(text: Column, schema: T.StructType, parsed: Column | None = None) -> list[Column]:
    """Columns for each field of ``schema`` parsed from the JSON ``text``.

    Text fields hold a string's content, or a number's literal text. JSON readers treat the
    quoted words "NaN" and "Infinity" as numbers; a quoted value in a number field is a wrong
    kind of value, so those rare cases are reset to NULL (the text check only runs for
    non-finite values).
    """
    if parsed is None:
        parsed = parse_object(text, schema)
    columns = []
    for field in schema.fields:
        value = parsed.getField(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            non_finite = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
            value = F.when(non_finite & _quoted_member(text, field.name), F.lit(None)).otherwise(value)
        elif isinstance(field.dataType, T.StringType):
            value = _literal_number(text, field.name, value)
        columns.append(value.cast(field.dataType).alias(field.name))
    return columns


PARSED = "_parsed"


def with_payload(df: DataFrame, text: str, schema: T.StructType) -> DataFrame:
    """Add the fields of ``schema`` parsed from column ``text``.

    The JSON is parsed once per row into a struct column and the fields are read from it.
    The parse is produced by a one-row ``explode``: filters on the parsed fields then stay
    above it instead of being pushed below (which would copy the parse into the filter,
    once per field, and run it where the scan runs).
    """
    staged = df.select("*", F.explode(F.array(_read_wrapped(F.col(text), schema))).alias(PARSED))
    fields = parse_payload(F.col(text), schema, _whole(F.col(PARSED)))
    return staged.select(*[F.col(c) for c in df.columns], *fields)


def is_json_object(text: Column) -> Column:
    """TRUE when ``text`` is one JSON object (NaN / Infinity tokens allowed)."""
    return parse_object(text, T.MapType(T.StringType(), T.StringType())).isNotNull()
