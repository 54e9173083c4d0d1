"""Near-duplicate embeddings: spherical k-means cells, cosine products within them.

Vectors are compared only with vectors of the same label. Spherical k-means centroids, fitted on a
bounded sample, assign every vector to the cell of the centroid it points to most closely. A pair
on two sides of a cell border is not lost: if two unit vectors are at most ``d`` apart, one of them
lies within ``d / 2`` of the border, so a vector also visits the cells whose border is that close.
Inside a cell, members and visitors meet in blocks of bounded size, as matrix products in double
precision. Equal vectors are compared once and carry their number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linking import comparison_blocks, connected_components, local_roots


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of at most ``cells`` cells of unit vectors, starting from the first distinct ones."""
    centroids = vectors[np.sort(np.unique(vectors, axis=0, return_index=True)[1])[:cells]]
    for _ in range(rounds):
        home = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centroids)
    return centroids


def cells_of(vectors: np.ndarray, centroids: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each unit vector's cell, and which cells it visits: those whose border is within ``reach``."""
    cosine = vectors @ centroids.T
    home = np.argmax(cosine, axis=1)
    between = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    visits = np.empty(cosine.shape, dtype=bool)
    for cell in range(len(centroids)):
        own = home == cell
        visits[own] = cosine[own][:, [cell]] - cosine[own] <= reach * between[cell] + 1e-9
    return home, visits


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """A column of lists as rows of a matrix, shorter lists padded with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(width, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = 0.93, cell_rows: int = 32_768, max_cells: int = 1024, fit_rows: int = 16_384,
                    block_rows: int = 2048) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``; keep one of each group.

    Returns per row with an id: ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, its own included) and ``kept`` (true for that
    id). A vector links with nothing if its label is null, or if it is null, empty, all zeros or
    has a null or non-finite component; so do vectors of different lengths. Rows with a null id
    are left out. All links are found, whatever the cells; ``fit_rows`` bounds the sample the
    centroids are fitted on, and ``max_cells`` the size of the centroid table.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where("id IS NOT NULL")
    usable = F.expr("label IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)"
                    " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    # rows with nothing to compare keep a null vector, so that they match no group below
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    groups = (rows.where("vector IS NOT NULL").groupBy("label", "vector")
              .agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint())
    count, width = groups.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    # chosen by id alone, so that only the sample's own vectors travel
    chosen = groups.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(fit_rows)
    sample = groups.join(F.broadcast(chosen), "id").orderBy(F.xxhash64("id"), "id", "vector").limit(fit_rows).select("vector").toArrow()["vector"].combine_chunks()
    cells = min(max_cells, max(8, -(-count // cell_rows)))
    centroids = spherical_kmeans(unit_rows(_matrix(sample, width)), cells)
    reach = np.sqrt(2 - 2 * threshold) / 2

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, visits = cells_of(unit_rows(_matrix(batch.column("vector"), width)), centroids, reach)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home.astype(np.int32)),
                     pa.array([np.flatnonzero(v).astype(np.int32) for v in visits], pa.list_(pa.int32()))],
                    names=[*batch.schema.names, "home", "visits"])

    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in groups.schema)}, home int, visits array<int>"
    placed = groups.mapInArrow(assign, schema)
    places = (placed.withColumn("cell", F.explode("visits"))
              .withColumn("key", F.struct("label", F.size("vector").alias("width"), "cell"))
              .withColumn("member", F.expr("cell = home")).withColumn("query", F.lit(True)))
    item = F.struct("id", "copies", "home", "visits", "vector")
    blocks = comparison_blocks(places, "key", item, F.hash("id"), block_rows)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield _compare(batch.column("members").slice(k, 1).flatten(), batch.column("queries").slice(k, 1).flatten(),
                               threshold, len(centroids))

    found = blocks.mapInArrow(compare, "id bigint, links bigint, root bigint").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found, "id", "root")
    groups = (groups.join(links, "id", "left").join(component, groups["id"] == component["node"], "left")
              .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", groups["id"]).alias("component_id")))
    return rows.join(groups, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))


def _compare(members: pa.StructArray, queries: pa.StructArray, threshold: float, cells: int) -> pa.RecordBatch:
    """Links between the members of one cell and the vectors that visit it, in both directions.

    A query counts its links to members. A member counts its links to visitors whose own cell it
    does not visit itself; otherwise it counts them there.
    """
    id_m, copies_m, home_m, visits_m, vector_m = members.flatten()
    id_q, copies_q, home_q, _, vector_q = queries.flatten()
    id_m, copies_m, id_q, copies_q = (x.to_numpy(zero_copy_only=False) for x in (id_m, copies_m, id_q, copies_q))
    near = unit_rows(_matrix(vector_q)) @ unit_rows(_matrix(vector_m)).T >= threshold
    near &= id_q[:, None] != id_m[None]
    visits = np.zeros((len(members), cells), dtype=bool)
    visits[np.repeat(np.arange(len(members)), visits_m.value_lengths().to_numpy(zero_copy_only=False)),
           visits_m.flatten().to_numpy(zero_copy_only=False)] = True
    unseen = near & ~visits[:, home_q.to_numpy(zero_copy_only=False)].T
    query, member = np.nonzero(near)
    node, root = local_roots(id_q[query], id_m[member])
    ids = np.concatenate([id_q, id_m, node])
    links = np.concatenate([near @ copies_m, copies_q @ unseen, np.zeros_like(node)])
    roots = np.concatenate([id_q, id_m, root])
    useful = (links > 0) | (ids != roots)
    return pa.RecordBatch.from_arrays([pa.array(x[useful].astype(np.int64)) for x in (ids, links, roots)],
                                      names=["id", "links", "root"])
