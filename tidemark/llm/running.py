"""Running sums and row numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BUCKETS = 4096


def hash_bucket(hashed: Column) -> Column:
    """One of ``BUCKETS`` buckets for a 64-bit hash; rows sorted by bucket, then hash, are well spread."""
    return F.shiftrightunsigned(hashed, 52)


def running_start(rows: DataFrame, group: str, bucket: str, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows before, within ``group``.

    Rows come in the order of ``bucket``, then ``order``. Only one bucket of a group is sorted in
    one task; the totals of the buckets are summed up separately.
    """
    rows = rows.withColumn("_amount", amount)
    before = F.sum("_total").over(W.partitionBy(group).orderBy(bucket).rowsBetween(W.unboundedPreceding, -1))
    totals = (rows.groupBy(group, bucket).agg(F.sum("_amount").alias("_total"))
              .select(group, bucket, F.coalesce(before, F.lit(0)).alias("_before")))
    inside = F.sum("_amount").over(W.partitionBy(group, bucket).orderBy(*order).rowsBetween(W.unboundedPreceding, -1))
    return (rows.withColumn(name, F.coalesce(inside, F.lit(0))).join(totals, [group, bucket])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_amount", "_before"))
