"""Shards of near equal bytes by a k-d tree over document metadata.

Starting with all documents, a node is split along its widest metadata dimension at the weighted median,
until every leaf holds the bytes of one shard. So documents of a shard are alike in length, source
and language. Copies of one text always share a shard. Medians are found by histograms that Spark
aggregates, each time finer around the median: the driver sees one row per node, never the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.running import hash_bucket, running_start

# A position along a dimension has VALUE_BITS for the value and as many for a hash that orders equal values.
VALUE_BITS = 20
BIN_BITS = 10
# Lengths are placed by log2(size) / 64, so those within a factor of two agree in all but this many bits.
OCTAVE_BITS = VALUE_BITS - 6
DIMENSIONS = ("by_length", "by_source", "by_lang")


def _position(value: Column, tie: Column) -> Column:
    """``value`` from [0, 1) and a 64-bit hash as one sortable number."""
    return F.shiftleft(F.floor(value * (1 << VALUE_BITS)), VALUE_BITS) + F.shiftrightunsigned(tie, 64 - VALUE_BITS)


def _spread(label: Column) -> Column:
    """A fixed place in [0, 1) for each value of a text column; null has one too."""
    return F.crc32(F.coalesce(label, F.lit("")).cast("binary")) / (1 << 32)


def widest_dimensions(at: DataFrame) -> DataFrame:
    """``node``, its ``bytes`` and ``dimension``, the number of the one along which they are spread widest.

    Width is the number of equally large values that would spread the bytes as much: (sum of bytes)^2 / sum of
    bytes^2 over sources, languages, or lengths within a factor of two."""
    values = F.array(*(F.struct(F.lit(k).alias("dimension"), F.shiftright(d, VALUE_BITS + (OCTAVE_BITS if d == "by_length" else 0)).alias("value"))
                       for k, d in enumerate(DIMENSIONS)))
    share = F.col("bytes").cast("double")
    widths = (at.select("node", "bytes", F.explode(values).alias("of")).groupBy("node", "of.dimension", "of.value").agg(F.sum("bytes").alias("bytes"))
              .groupBy("node", "dimension").agg(F.sum("bytes").alias("bytes"), (F.pow(F.sum(share), 2) / F.sum(share * share)).alias("width")))
    return widths.groupBy("node").agg(F.max("bytes").alias("bytes"), F.max_by("dimension", F.struct(F.round("width", 6), -F.col("dimension"))).alias("dimension"))


def split_nodes(at: DataFrame, open_nodes: dict[int, int]) -> list[tuple[int, int, int, int]]:
    """Where to split nodes: ``(node, dimension, cut, shards of the left part)``.

    ``at`` has ``node``, ``bytes`` and a position per dimension; ``open_nodes`` gives each node's number of
    shards. Positions below the cut go left. The cut is at the weighted median, or for an odd number of
    shards beside it, and the parts get shards by their bytes.
    """
    nodes = {}
    for row in widest_dimensions(at).collect():  # one row per open node, like every result below
        count = open_nodes[row["node"]]
        nodes[row["node"]] = {"dimension": row["dimension"], "prefix": 0, "below": 0, "bin_bytes": 0,
                              "bytes": row["bytes"], "wanted": row["bytes"] * (count // 2) / count}
    for shift in range(2 * VALUE_BITS - BIN_BITS, -1, -BIN_BITS):
        table = at.sparkSession.createDataFrame([(n, s["dimension"], s["prefix"], s["wanted"] - s["below"]) for n, s in nodes.items()],
                                                "node int, dimension int, prefix bigint, missing double")
        position = F.element_at(F.array(*DIMENSIONS), F.col("dimension") + 1)
        bins = (at.join(F.broadcast(table), "node").withColumn("bin", F.shiftright(position, shift))
                .where(F.shiftright("bin", BIN_BITS) == F.col("prefix"))
                .groupBy("node", "bin").agg(F.sum("bytes").alias("bytes"), F.first("missing").alias("missing")))
        upto = F.sum("bytes").over(W.partitionBy("node").orderBy("bin"))  # a node has at most 2^BIN_BITS bins
        median = bins.withColumn("upto", upto).where("upto >= missing").groupBy("node").agg(F.min(F.struct("bin", "bytes", "upto")).alias("at"))
        for row in median.select("node", "at.*").collect():
            node = nodes[row["node"]]
            node["prefix"], node["bin_bytes"] = row["bin"], row["bytes"]
            node["below"] += row["upto"] - row["bytes"]
    splits = []
    for node, s in nodes.items():
        count = open_nodes[node]
        after = s["below"] + s["bin_bytes"] - s["wanted"] < s["wanted"] - s["below"]  # to the side where it fits better
        left = s["below"] + s["bin_bytes"] * after
        splits.append((node, s["dimension"], s["prefix"] + after, min(max(round(count * left / s["bytes"]), 1), count - 1)))
    return splits


def assign(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, id_col: str = "doc_id",
           text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Put each document in a shard: ``id_col``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    Without ``shards``, there are as many as ``target_bytes`` need. ``size`` is the text's UTF-8 bytes plus 1, and
    the ``law`` is ``bytes``: shards have near equal sums of sizes. Only a group of equal texts larger than a
    fair share makes an exception: it fills a shard alone, and the other shards share the rest. ``slot`` numbers a
    shard's rows from 0 without gaps; ``grown_shard`` is null, as a further shard moves rows between all. Null
    texts count as empty; null ids, sources and languages are values like any other; repeated rows stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("text_hash"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang")).checkpoint()
    tie = F.col("text_hash")
    groups = (rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.max("size").alias("size"), F.min("source").alias("source"), F.min("lang").alias("lang"))
              .select("text_hash", "bytes", _position(F.log2("size") / 64, tie).alias("by_length"),
                      _position(_spread(F.col("source")), tie).alias("by_source"), _position(_spread(F.col("lang")), tie).alias("by_lang"),
                      F.lit(0).alias("node")).checkpoint())
    if shards is None:
        shards = max(1, -(-(groups.agg(F.sum("bytes")).first()[0] or 0) // target_bytes))
    # groups that fill a shard alone get one each; there are fewer of them than shards
    free, rest, alone = shards, groups.agg(F.sum("bytes")).first()[0] or 0, []
    for row in groups.orderBy(F.desc("bytes"), "text_hash").limit(shards).select("text_hash", "bytes").collect():
        if free > 1 and row["bytes"] * free > rest:
            free, rest = free - 1, rest - row["bytes"]
            alone.append((row["text_hash"], free))
    if alone:
        table = groups.sparkSession.createDataFrame(alone, "text_hash bigint, own int")
        groups = groups.join(F.broadcast(table), "text_hash", "left").withColumn("node", F.coalesce("own", "node")).drop("own")
    # a node is numbered by the first of its shards; a leaf is a node of one shard
    nodes = {0: free}
    while open_nodes := {n: count for n, count in nodes.items() if count > 1}:
        splits = split_nodes(groups.where(F.col("node").isin(*open_nodes)), open_nodes)
        nodes = {n: count for n, count in nodes.items() if count == 1}
        for node, _, _, left in splits:
            nodes |= {node: left, node + left: open_nodes[node] - left}
        if splits:
            table = groups.sparkSession.createDataFrame(splits, "node int, dimension int, cut bigint, step int")
            position = F.element_at(F.array(*DIMENSIONS), F.col("dimension") + 1)
            groups = groups.join(F.broadcast(table), "node", "left").withColumn(
                "node", F.when(position >= F.col("cut"), F.col("node") + F.col("step")).otherwise(F.col("node"))).drop("dimension", "cut", "step")
    placed = (rows.join(groups.select("text_hash", F.col("node").alias("shard")), "text_hash")
              .withColumn("_order", F.xxhash64("_id", "text_hash")).withColumn("bucket", hash_bucket(F.col("_order"))))
    return running_start(placed, "shard", "bucket", [F.col("_order"), F.col("_id")], F.lit(1), "slot").select(
        F.col("_id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
