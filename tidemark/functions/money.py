"""Exact money totals.

Amounts travel as doubles. Sums are taken over DECIMAL values (the shortest decimal text of
each double, kept to 12 places), rounded half-up to cents at the end and returned as double,
so totals do not depend on the order in which partial sums meet. Amounts from 10^16 on have no
cents in a double and could outgrow a DECIMAL; they are summed beside it as doubles, so no
finite amount is ever left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(38,12)"
LARGE = 1e16


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(amount: str | Column) -> Column:
    """Sum of the finite amounts (aggregate) in two parts: ``exact`` and ``large``."""
    value = _col(amount)
    is_large = (F.abs(value) >= LARGE) & (F.abs(value) < float("inf"))
    return F.struct(
        F.sum(F.when(F.abs(value) < LARGE, value.try_cast(MONEY_DECIMAL))).alias("exact"),
        F.sum(F.when(is_large, value.cast("double"))).alias("large"),
    )


def sum_of_totals(total: str) -> Column:
    """Aggregate: the sum of ``exact_sum`` results."""
    return F.struct(F.sum(f"{total}.exact").alias("exact"), F.sum(f"{total}.large").alias("large"))


def rounded_money(total: str | Column) -> Column:
    """A total from ``exact_sum`` rounded half-up to 2 decimals, as double; NULL without amounts."""
    exact = F.round(_col(total)["exact"], 2).cast("double")
    large = _col(total)["large"]
    return F.coalesce(exact + large, exact, large)


def money_total(amount: str | Column) -> Column:
    """Aggregate: exact sum rounded half-up to cents, as double."""
    return rounded_money(exact_sum(amount))
