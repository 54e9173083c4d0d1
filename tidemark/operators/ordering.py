"""Scans over a global order without funnelling rows through one task.

``range_split`` sorts with a range-partitioned shuffle (sampled bounds split any burst of
equal-looking keys as long as the order key is unique) and saves the result to the checkpoint
folder, so partition ids stay fixed if an executor is lost and work is recomputed. Per
partition summaries (a handful of rows per partition) then carry state across partitions:

* ``number_rows``: row counts -> starting offsets -> 1, 2, 3, ... in global order.
* ``running_max_before``: per-partition maxima -> the maximum carried in from earlier
  partitions, combined with a running maximum inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.operators.lookup import bounded_broadcast
from tidemark.session import ensure_checkpoint_dir

PART = "_part"


def range_split(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows sorted by ``order`` across partitions, tagged with their partition id, saved."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.orderBy(*order).withColumn(PART, F.spark_partition_id()).checkpoint()


def number_rows(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (a total order gives stable numbers)."""
    ordered = range_split(df, order)
    counts = ordered.groupBy(PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = bounded_broadcast(
        counts.select(PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(PART).orderBy(*order)
    numbered = ordered.join(starts, PART).withColumn(name, F.col("_start") + F.row_number().over(inside))
    return numbered.drop(PART, "_start")


def running_max_before(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows strictly before each row in ``order``."""
    ordered = range_split(df, order)
    per_part = ordered.groupBy(PART).agg(F.max(value).alias("_part_max"))
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = bounded_broadcast(per_part.select(PART, F.max("_part_max").over(earlier).alias("_carried")))
    before = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = ordered.withColumn("_inside", F.max(value).over(before))
    return (
        inside.join(carried, PART)
        .withColumn(name, F.greatest("_carried", "_inside"))
        .drop(PART, "_carried", "_inside")
    )
