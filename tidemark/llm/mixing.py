"""Mix documents of several sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, again from the start if need be, and the
line is divided into blocks of equal word counts: a document belongs to the block in which it starts,
and is always taken whole. The mix is a sequence of slots. A Fibonacci lattice,
the exact form of golden-ratio points, spreads the slots over [0, 1), where every source owns a
stretch as long as its share: so in any run of slots each source appears as often as its weight
says, within a few slots. The n-th slot of a source takes the source's n-th block.

Only DataFrame functions are used. Ranks and running sums are taken in two steps (within small
buckets, then over bucket totals), so that a source with most of the rows is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.running import BUCKETS, hash_bucket, running_start

# Neighbouring Fibonacci numbers: slot i lies at (i * STEP mod PERIOD) / PERIOD.
PERIOD = 1_134_903_170
STEP = 701_408_733
# Equal parts of [0, 1) by which slots find the stretches of the sources.
CELLS = 1024
WORD = "[^ \\t-\\r]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``rank``, ``target``.

    ``sizes`` has a row per source. In code point order, null last, sources take ``weights`` in turn
    and share ``total`` times all words by weight. A target stops at ``most`` times its source's
    size, and what it leaves is shared by weight among the others. The sources are ranked in one
    task, which holds one row per source.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = (ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("rank") % len(weights) + 1))
              .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    every, line = W.partitionBy(), W.orderBy(F.col("cap") / F.col("weight"), "rank")
    spent = F.coalesce(F.sum("cap").over(line.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    shared = F.sum("source_size").over(every) * F.lit(float(total))
    # words per unit of weight, if exactly the sources before this one stop at their cap
    level = (shared - spent) / F.sum("weight").over(line.rowsBetween(0, W.unboundedFollowing))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", "rank", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def slot_schedule(sources: DataFrame, slots: int) -> DataFrame:
    """Assign ``slots`` slots to the sources' blocks: ``slot``, ``rank`` (of the source), ``block``.

    ``sources`` has ``rank``, the number of ``blocks`` it shall have and ``first``, the sum of the
    blocks of the sources before it. The lattice gives each source that number within a few slots;
    the slots one source has too many go to the blocks another lacks.
    """
    spark = sources.sparkSession
    place = ((F.col("id") % PERIOD) * STEP % PERIOD) * F.lit(slots / PERIOD)
    cell = F.floor(F.col("place") * F.lit(CELLS / slots))
    points = spark.range(slots).select(F.col("id").alias("slot"), place.alias("place")).withColumn("cell", cell)
    stretches = sources.where("blocks > 0").select(
        "rank", "blocks", "first",
        F.explode(F.sequence(F.floor(F.col("first") * F.lit(CELLS / slots)),
                             F.floor((F.col("first") + F.col("blocks")) * F.lit(CELLS / slots)))).alias("cell"))
    owned = points.join(stretches, "cell").where("place >= first AND place < first + blocks").select("slot", "rank", "blocks")
    owned = owned.withColumn("bucket", F.floor(F.col("slot") * F.lit(BUCKETS / slots)))
    ranked = running_start(owned, "rank", "bucket", [F.col("slot")], F.lit(1), "block").select("slot", "rank", "block", "blocks").checkpoint()
    spare = ranked.where("block >= blocks").select("slot", F.row_number().over(W.orderBy("slot")).alias("k"))
    had = ranked.groupBy("rank").agg(F.count("*").alias("had"))
    lacking = (sources.select("rank", "blocks").join(had, "rank", "left").withColumn("had", F.coalesce("had", F.lit(0)))
               .where("had < blocks").select("rank", F.explode(F.expr("sequence(had, blocks - 1)")).alias("block"))
               .withColumn("k", F.row_number().over(W.orderBy("rank", "block"))))
    return (ranked.where("block < blocks").select("slot", "rank", "block")
            .union(spare.join(lacking, "k").select("slot", "rank", "block")))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0, block_words: int = 4096,
             seed: int = 17) -> DataFrame:
    """What a mix takes from each document.

    Returns ``id_col``, ``text_hash``, ``size`` (words), ``source_size``, ``target`` (of its source,
    see :func:`source_targets`), ``taken`` (words the mix takes, repeats counted) and ``slots``, one for
    each time it is taken. Documents are taken whole: the last one of a source's line is in if that
    brings the source nearer to its target, so each source misses it by half a document at most. No
    document is taken more than ``most`` times, rounded up. Null texts have no words and are never
    taken; a row repeated with equal id and text counts once; null ids and sources are values like any
    other.
    """
    key = [id_col, "text_hash"]
    rows = (docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
            .groupBy(*key).agg(F.min("source").alias("source"), F.max("size").alias("size")).checkpoint())
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (source_targets(sizes, weights, total, most).withColumn("line", F.round("target").cast("bigint"))
               .withColumn("blocks", F.ceil(F.col("line") / block_words)))
    before = F.sum("blocks").over(W.orderBy("rank").rowsBetween(W.unboundedPreceding, -1))
    sources = sources.withColumn("first", F.coalesce(before, F.lit(0))).checkpoint()
    slots = sources.agg(F.sum("blocks")).first()[0] or 0

    rows = rows.withColumnRenamed("source", "_source")
    rows = rows.join(sources, rows["_source"].eqNullSafe(sources["source"])).drop("_source", "source", "first", "blocks")
    none = F.array().cast("array<bigint>")
    if not slots:
        return rows.select(*key, "size", "source_size", "target", F.lit(0).cast("bigint").alias("taken"), none.alias("slots"))
    shuffled = rows.where("size > 0").withColumn("_order", F.xxhash64(F.lit(seed), *key))
    shuffled = running_start(shuffled.withColumn("bucket", hash_bucket(F.col("_order"))), "rank", "bucket",
                             [F.col("_order"), *map(F.col, key)], F.col("size"), "start")
    copies = (shuffled.where("start < line")
              .withColumn("at", F.explode(F.expr("sequence(start, line - 1, source_size)")))
              .where("2 * (line - at) >= size")
              .select(*key, "size", "rank", F.expr(f"at div {block_words}").alias("block")))
    takes = (copies.join(slot_schedule(sources, slots), ["rank", "block"])
             .groupBy(*key).agg(F.sum("size").alias("taken"), F.sort_array(F.collect_list("slot")).alias("slots")))
    takes = takes.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), "taken", "slots")
    return (rows.join(takes, rows[id_col].eqNullSafe(takes["_id"]) & (rows["text_hash"] == takes["_hash"]), "left")
            .select(*key, "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("slots", none).alias("slots")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **settings) -> DataFrame:
    """The mixed documents: ``docs`` with a row for each time a document is taken, and ``slot``.

    Sorted by ``slot`` they are the training sequence. Texts are never cut. Settings and odd rows as in :func:`plan_mix`.
    """
    plan = (plan_mix(docs, id_col, text_col, source_col, **settings).where("taken > 0")
            .select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), "slots"))
    keep = [c for c in docs.columns if c != "slot"]
    own = docs.select(F.struct(*keep).alias("_doc"), F.col(id_col).alias("_key"), F.xxhash64(text_col).alias("_text_hash"))
    once = own.withColumn("_n", F.row_number().over(W.partitionBy("_key", "_text_hash").orderBy("_key"))).where("_n = 1")
    taken = (once.join(plan, F.col("_key").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
             .select("_doc", F.explode("slots").alias("slot")))
    return taken.select(*(F.col(f"_doc.{c}").alias(c) for c in keep), "slot")
