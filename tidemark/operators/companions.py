"""Products that users meet in the same session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION = ["user_id", "session_id"]


def products_seen_together(events: DataFrame, top: int = 10, most_products: int = 500) -> DataFrame:
    """For each product the ``top`` others that share most sessions with it, ties in byte order.

    ``share`` is the part of the product's sessions that hold the companion too. Events without session or product
    don't count; a session counts once for each pair. Each pair is counted in one direction and then turned round.
    The pairs of a session with more than ``most_products`` products, as automated accounts have, are dealt out to several tasks.
    """
    seen = (events.where(F.col("session_id").isNotNull() & (F.col("product_id") != ""))
            .select(*SESSION, "product_id").distinct())
    wide = (seen.groupBy(*SESSION).agg(F.count("*").alias("_products")).where(F.col("_products") > most_products)
            .select(*SESSION, F.ceil(F.col("_products") / most_products).cast("int").alias("_groups")))
    dealt = seen.join(wide, SESSION, "left").withColumn("_groups", F.coalesce("_groups", F.lit(1)))
    # one side of each pair is in one group of its session, the other side in all of them
    one = dealt.select(*SESSION, "product_id", F.pmod(F.xxhash64("product_id"), "_groups").cast("int").alias("_group"))
    other = dealt.select(*SESSION, F.col("product_id").alias("companion"), F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_group"))
    pairs = (one.join(other, [*SESSION, "_group"]).where(F.col("product_id") < F.col("companion"))
             .groupBy("product_id", "companion").agg(F.count("*").alias("sessions_together")))
    both = pairs.select("sessions_together", F.explode(F.array(
        F.struct("product_id", "companion"), F.struct(F.col("companion").alias("product_id"), F.col("product_id").alias("companion")))).alias("_pair")
    ).select("_pair.*", "sessions_together")
    best = Window.partitionBy("product_id").orderBy(F.desc("sessions_together"), "companion")
    sessions = seen.groupBy("product_id").agg(F.count("*").alias("_sessions"))
    return (both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(sessions, "product_id")
            .select("product_id", "rank", "companion", "sessions_together", (F.col("sessions_together") / F.col("_sessions")).alias("share")))
