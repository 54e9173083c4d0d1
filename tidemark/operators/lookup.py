"""Lookups against the product master (stream-static or batch).

The master is a dimension of fixed size, but nothing forces that: its distinct keys are
broadcast only after a bounded count proves them small; otherwise the join stays a shuffle
join (and adaptive execution may still turn it into a broadcast once measured).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this many keys a lookup side is not broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a large side.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def master_keys(master: DataFrame, key: str = "product_id") -> DataFrame:
    """Distinct master keys; a repeated master key can never multiply looked-up rows."""
    return bounded_broadcast(master.select(key).where(F.col(key).isNotNull()).distinct())


def keep_known(df: DataFrame, keys: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows whose ``key`` equals some master key exactly; rows are never multiplied."""
    return df.join(keys, on=key, how="left_semi")


def keep_unknown(df: DataFrame, keys: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows whose ``key`` equals no master key; a NULL key is kept (it matches nothing)."""
    return df.join(keys, on=key, how="left_anti")


def mark_known(df: DataFrame, keys: DataFrame, key: str = "product_id",
               marker: str = "product_known") -> DataFrame:
    """Add a boolean ``marker``: TRUE when ``key`` is in the master, FALSE otherwise."""
    flagged = keys.select(F.col(key).alias("_lookup_key"), F.lit(True).alias(marker))
    joined = df.join(flagged, df[key] == flagged["_lookup_key"], "left")
    return joined.drop("_lookup_key").withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
