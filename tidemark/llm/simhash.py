"""Near-duplicate texts by SimHash fingerprints, found with BK-trees.

A text's fingerprint has a bit set where more than half of its word shingles' hashes have it, so
texts that share most shingles differ in few bits. Links between fingerprints within ``radius``
bits are found exactly:

* The 64 bits are cut into bands. Two fingerprints within ``radius`` bits agree in all bits of at
  least ``bands - radius`` bands, so they meet under one of the keys made of that many bands.
* The fingerprints under a key form a shard. Each shard gets a BK-tree: a child hangs under its
  parent by its integer Hamming distance to it. The tree goes to every block of searching
  fingerprints of the shard, and a search only follows edges within the radius of its own
  distance to the node.
* Equal fingerprints are one node, and a block reports a component label per fingerprint instead
  of its pairs, so large groups of copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linking import comparison_blocks, connected_components, local_roots

HASH_SEED = 42
BITS = 64
# Shingles hashed at a time; bounds the memory that a very long text needs.
_SLICE = 1 << 18
# Pairs of fingerprint and tree node looked at together while searching.
_FRONTIER = 1 << 18


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a text shorter than a shingle counts
    as one shingle. Repeated shingles count each time.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = len(words) - width + 1
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, shingles, _SLICE):
        part = words[start:start + _SLICE + width - 1]
        joined, ends = b" ".join(part), np.cumsum([len(w) + 1 for w in part]).tolist()
        starts = [0, *ends]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED)
                           for a, b in zip(starts, ends[width - 1:])], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > shingles, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Column of :func:`simhash` fingerprints (bigint)."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def grow_trees(bits: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """BK-trees of all shards (numbered from 0, each with a fingerprint) at once, level by level.

    Returns the position in ``bits`` of each tree node, roots first in the order of the shards,
    and for every other node ``parent * 65 + distance to the parent`` in ascending order, then
    the number of roots.
    """
    items = np.argsort(shard, kind="stable")
    key = shard[items]
    nodes, edges, made = [], [], 0
    while items.size:
        first = np.concatenate([[True], key[1:] != key[:-1]])
        nodes.append(items[first])
        edges.append(key[first])
        head = np.cumsum(first) - 1
        rest = ~first
        distance = np.bitwise_count(bits[items[rest]] ^ bits[nodes[-1][head[rest]]])
        key = (made + head[rest]) * (BITS + 1) + distance
        order = np.argsort(key, kind="stable")
        items, key, made = items[rest][order], key[order], made + nodes[-1].size
    return np.concatenate(nodes), np.concatenate(edges[1:] or [edges[0][:0]]), nodes[0].size


def search_trees(trees: tuple, bits: np.ndarray, queries: np.ndarray, shard: np.ndarray,
                 radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (query, member) of all fingerprints of a query's shard within ``radius`` bits."""
    nodes, edges, roots = trees
    waiting = [(np.arange(queries.size), shard)]
    while waiting:
        query, node = waiting.pop()
        if query.size > _FRONTIER:
            waiting += [(query[k:k + _FRONTIER], node[k:k + _FRONTIER]) for k in range(0, query.size, _FRONTIER)]
            continue
        distance = np.bitwise_count(queries[query] ^ bits[nodes[node]]).astype(np.int64)
        near = distance <= radius
        if near.any():
            yield query[near], nodes[node[near]]
        low = np.searchsorted(edges, node * (BITS + 1) + np.maximum(distance - radius, 0))
        high = np.searchsorted(edges, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
        fan = high - low  # at most 2 * radius + 1 children
        if fan.any():
            child = np.arange(fan.sum()) + np.repeat(low - np.cumsum(fan) + fan, fan)
            waiting.append((np.repeat(query, fan), roots + child))


def similar_fingerprints(prints: DataFrame, radius: int = 4, bands: int = 6, block_rows: int = 1024) -> DataFrame:
    """Links between distinct fingerprints within ``radius`` bits, as ``id``, ``root`` pairs.

    ``prints`` has one row per distinct fingerprint: ``id`` and ``bits``. The pairs connect
    exactly the fingerprints that chains of links connect; they are not all the links.
    ``bands`` must exceed ``radius``: more bands make smaller shards, but more keys per row.
    """
    if bands <= radius:
        raise ValueError("bands must exceed radius")
    edges = [BITS * k // bands for k in range(bands + 1)]
    masks = []
    for agreed in combinations(range(bands), bands - radius):
        mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in agreed)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    keys = F.array(*(F.struct(F.lit(k).alias("bands"), F.col("bits").bitwiseAND(F.lit(m)).alias("value"))
                     for k, m in enumerate(masks)))
    rows = prints.select("id", "bits", F.explode(keys).alias("shard"), F.lit(True).alias("member"), F.lit(True).alias("query"))
    blocks = comparison_blocks(rows, "shard", F.struct("id", "bits"), F.hash("bits"), block_rows)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (ids, bits, tree), (query_ids, query_bits, query_tree) = (_flat(batch.column(c)) for c in (0, 1))
            trees = grow_trees(bits, tree)
            links = (np.empty(0, np.int64),) * 2
            for query, member in search_trees(trees, bits, query_bits, query_tree, radius):
                apart = query_ids[query] != ids[member]
                links = local_roots(np.append(links[0], query_ids[query[apart]]), np.append(links[1], ids[member[apart]]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in links], names=["id", "root"])

    return blocks.mapInArrow(link, "id bigint, root bigint").where("id != root").distinct()


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, fingerprints and row number of all items of a column of lists."""
    items = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return (items.field("id").to_numpy(zero_copy_only=False),
            items.field("bits").to_numpy(zero_copy_only=False).view(np.uint64), rows)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``radius`` differing bits.

    Returns per document ``id_col``, ``fingerprint`` (16 lowercase hex digits), ``component_id``
    (smallest id reachable by links, the document's own included) and ``kept`` (true for that
    document). Null and empty texts have fingerprint zero and link with each other. Rows with a
    null id are left out, since they can't be named; a repeated id counts once for each row.
    An empty table gives an empty result.
    """
    prints = (docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("bits"))
              .where("id IS NOT NULL").checkpoint())
    distinct = prints.groupBy("bits").agg(F.min("id").alias("id"))
    linked = connected_components(similar_fingerprints(distinct, radius), "id", "root")
    groups = (distinct.join(linked, distinct["id"] == linked["node"], "left")
              .select("bits", F.coalesce("component", "id").alias("component_id")))
    return prints.join(groups, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"))
