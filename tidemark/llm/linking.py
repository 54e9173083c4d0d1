"""Shared parts of the similarity joins: bounded comparison blocks and connected components.

Both near-duplicate operators first narrow the search to groups of rows under a common key and
then compare rows inside a group. A group can hold a large share of the table, so groups are cut
into blocks of bounded size before any of them reaches a task, and every (member block, query
block) combination is compared: nothing is capped and nothing is lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparison_blocks(rows: DataFrame, key: str, item: Column, salt: Column, block_rows: int) -> DataFrame:
    """Collect ``item`` of the rows under each ``key`` into blocks that one task can compare.

    ``rows`` needs the boolean columns ``member`` (the row can be found) and ``query`` (the row
    searches); a row may be both. Returns ``members`` and ``queries``, arrays of about
    ``block_rows`` items at most, so that each query meets each member of its key in exactly one
    block. Keys with nothing to compare (no member, no query, or a single row) are dropped.
    """
    sizes = (
        rows.groupBy(key)
        .agg(F.count_if("member").alias("_m"), F.count_if("query").alias("_q"), F.count("*").alias("_n"))
        .where("_m > 0 AND _q > 0 AND _n > 1")
        .select(key, *(F.ceil(F.col(c) / block_rows).cast("int").alias(c) for c in ("_m", "_q")))
    )
    as_member = F.expr("transform(sequence(0, _q - 1), j -> struct(pmod(_salt, _m) AS i, j AS j, true AS m, false AS q))")
    as_query = F.expr("transform(sequence(0, _m - 1), i -> struct(i AS i, pmod(_salt, _q) AS j, false AS m, true AS q))")
    whole = F.expr("array(struct(0 AS i, 0 AS j, member AS m, query AS q))")
    none = F.expr("filter(array(struct(0 AS i, 0 AS j, false AS m, false AS q)), x -> false)")
    places = F.when(F.expr("_m = 1 AND _q = 1"), whole).otherwise(
        F.concat(F.when(F.col("member"), as_member).otherwise(none), F.when(F.col("query"), as_query).otherwise(none)))
    return (
        rows.select(key, "member", "query", item.alias("_item"), salt.cast("int").alias("_salt"))
        .join(sizes, key)
        .select(key, "_item", F.explode(places).alias("_at"))
        .groupBy(key, "_at.i", "_at.j")
        .agg(F.collect_list(F.when(F.col("_at.m"), F.col("_item"))).alias("members"),
             F.collect_list(F.when(F.col("_at.q"), F.col("_item"))).alias("queries"))
        .select("members", "queries").where("size(members) > 0 AND size(queries) > 0")
    )


def local_roots(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked id and the smallest id of its component among the links ``left[k] - right[k]``.

    One row per id, however many links there are; the rows are links themselves that connect
    the same ids, so results can be merged by calling this again.
    """
    ids, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = place[:left.size], place[left.size:]
    label = np.arange(ids.size)
    while left.size:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(label, before):
            break
    return ids, ids[label]


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node with a link.

    Alternates two rewrites of the edges until nothing changes: every node tells its larger
    neighbours about the smallest node it knows, then its smaller ones. Each is an aggregation and
    a join on the node, so no component or hub is gathered in one task. The edges are
    checkpointed after each pass; the number of passes grows with the logarithm of the longest path.
    """
    edges = (links.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct().checkpoint())
    seen = _signature(edges)
    while seen[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .union(lowest).distinct().checkpoint())
        before, seen = seen, _signature(edges)
        if seen == before:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them, to see whether a pass changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
