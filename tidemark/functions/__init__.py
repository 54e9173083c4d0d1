"""Column-level building blocks, all built from Spark's own functions (no Python UDFs)."""

from tidemark.functions.convert import strict_double, strict_int, utc_date, iso_instant
from tidemark.functions.money import exact_sum, rounded_money
from tidemark.functions.payload import as_text, parse_payload
from tidemark.functions.rules import Rule, all_pass, failed_rules

__all__ = [
    "Rule",
    "all_pass",
    "as_text",
    "exact_sum",
    "failed_rules",
    "iso_instant",
    "parse_payload",
    "rounded_money",
    "strict_double",
    "strict_int",
    "utc_date",
]
