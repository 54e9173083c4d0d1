"""Validation rules as data.

A rule is a name and a boolean Column. It passes only when the Column is TRUE; NULL counts as
a failure, so three-valued logic can never let a row slip past every output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    check: Column

    def passed(self) -> Column:
        return F.coalesce(self.check, F.lit(False))


def failed_rules(rules: list[Rule]) -> Column:
    """Array of the names of failed rules, in rule order (empty when all pass, as most rows do)."""
    names = F.array_compact(F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in rules]))
    return F.when(all_pass(rules), F.array().cast("array<string>")).otherwise(names)


def all_pass(rules: list[Rule]) -> Column:
    return reduce(lambda a, b: a & b, [r.passed() for r in rules])
