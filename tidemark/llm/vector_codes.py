"""Compression of vectors to a byte for each of their parts, with codebooks learned by Lloyd's algorithm.

Each part of a vector lives in a partition chosen by its position, its codebook entry and a salt that spreads
frequent entries. There it stays: in every round the partitions add up their resident parts, the few
sums give the new codebooks, every part looks for its nearest entry again, and only parts whose
entry changed move in the next shuffle. All arithmetic is on integers, so results don't depend on order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
# Up to this size of a component, squared distances are exact in double precision.
EXACT_BELOW = 1 << 22
LARGEST = 1 << 52  # of a component
LARGEST_ERROR = (1 << 63) - 1


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 * x)`` for each component, at most ``LARGEST`` in size."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def nearest(parts: np.ndarray, codebook: np.ndarray, rows: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """For each part, the index of the nearest entry (the lowest of equally near ones) and the squared distance.

    Larger numbers are multiplied as Python integers, which is slower but exact as well."""
    small = max(np.abs(parts).max(initial=0), np.abs(codebook).max(initial=0)) < EXACT_BELOW
    kind = np.float64 if small else object
    entries = codebook.astype(kind)
    lengths = (entries * entries).sum(axis=1)
    codes, errors = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k in range(0, len(parts), rows):
        some = parts[k:k + rows].astype(kind)
        distance = lengths - 2 * (some @ entries.T)
        codes.append(np.argmin(distance, axis=1))
        error = distance[np.arange(len(some)), codes[-1]] + (some * some).sum(axis=1)
        errors.append((error if small else np.minimum(error, LARGEST_ERROR)).astype(np.int64))
    return np.concatenate(codes), np.concatenate(errors)


def stacked(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 0))


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def first_codebooks(vectors: DataFrame, entries: int, positions: int, id_col: str, vector_col: str) -> np.ndarray:
    """``positions`` codebooks: the parts of the ``entries`` vectors with the smallest ids, a bounded number of rows."""
    rows = vectors.where(F.col(id_col).isNotNull()).orderBy(id_col, vector_col).select(vector_col).limit(entries).collect()
    if not rows:
        return np.zeros((positions, 0, 0), np.int64)
    start = whole_numbers(np.array([row[0] for row in rows]))
    if start.shape[1] % positions:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {positions} equal parts")
    return np.stack(np.split(start, positions, axis=1))


def fit(vectors: DataFrame, entries: int = 256, positions: int = 4, rounds: int = 4, id_col: str = "vec_id",
        vector_col: str = "embedding") -> np.ndarray:
    """Codebooks after ``rounds`` rounds, as integers by position, entry and component.

    They start from the vectors with the smallest ids. An entry becomes the mean of its parts, rounded down; an entry
    without parts stays. Vectors that are null or hold null or non-finite components are left out, repeated
    rows count each time, and no vectors give empty codebooks.
    """
    vectors = usable(vectors, vector_col)
    codebooks = first_codebooks(vectors, entries, positions, id_col, vector_col)
    if not codebooks.size:
        return codebooks
    width = codebooks.shape[2]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(stacked(batch.column(1)))
            for position, parts in enumerate(np.split(whole, positions, axis=1) if len(whole) else []):
                codes, _ = nearest(parts, codebooks[position])
                yield members(np.full(len(parts), position), codes, codes, batch.column(0), parts)

    def members(position, before, entry, key, parts) -> pa.RecordBatch:
        ends = pa.array(np.arange(len(parts) + 1, dtype=np.int32) * width)
        return pa.RecordBatch.from_arrays(
            [pa.array(position, pa.int32()), pa.array(before, pa.int32()), pa.array(entry, pa.int32()), key,
             pa.ListArray.from_arrays(ends, pa.array(parts.ravel(), pa.int64()))], names=["position", "before", "entry", "key", "part"])

    def assign_to(books: np.ndarray):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                position, entry = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                parts = stacked(batch.column(4))
                after = entry.copy()
                for p in np.unique(position):
                    after[position == p] = nearest(parts[position == p], books[p])[0]
                yield members(position, entry, after, batch.column(3), parts)
        return assign

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((positions, codebooks.shape[1], width), object), np.zeros((positions, codebooks.shape[1]), np.int64)
        for batch in batches:
            owner = batch.column(0).to_numpy().astype(np.int64) * codebooks.shape[1] + batch.column(2).to_numpy()
            order = np.argsort(owner, kind="stable")
            present, begin, number = np.unique(owner[order], return_index=True, return_counts=True)
            if present.size:
                at = np.unravel_index(present, counts.shape)
                sums[at] += np.add.reduceat(stacked(batch.column(4))[order], begin, axis=0).astype(object)
                counts[at] += number
        position, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[position, entry], pa.int64()),
             pa.array([[str(x) for x in row] for row in sums[position, entry]], pa.list_(pa.string()))], names=["position", "entry", "parts", "sums"])

    def entry_sums(resident: DataFrame) -> list:
        """One row for each entry that has parts, with their number and the sums of their components."""
        total = F.array(*(F.sum(F.get("sums", F.lit(k)).cast("decimal(38,0)")) for k in range(width)))
        return (resident.mapInArrow(add_up, "position int, entry int, parts bigint, sums array<string>")
                .groupBy("position", "entry").agg(F.sum("parts").alias("parts"), total.alias("sums")).collect())

    schema = "position int, before int, entry int, key bigint, part array<bigint>"
    key = F.xxhash64(id_col, vector_col).alias("key")
    assigned = vectors.select(key, vector_col).mapInArrow(split, schema).persist()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = assigned.groupBy("position", "entry").count().collect()
    share = max(sum(row["count"] for row in sizes) // tasks, 1)
    salts = np.ones(codebooks.shape[:2], np.int64)
    for row in sizes:
        salts[row["position"], row["entry"]] = -(-row["count"] // share)

    def settled(moving: DataFrame) -> DataFrame:
        """Send parts to the partition of their position, entry and salt."""
        spread = F.element_at(F.lit(salts.ravel().tolist()), F.col("position") * codebooks.shape[1] + F.col("entry") + 1)
        return moving.repartition(tasks, "position", "entry", F.pmod("key", spread))

    resident = settled(assigned).persist()
    held = [assigned, resident]
    for k in range(rounds):
        codebooks = codebooks.copy()
        for row in entry_sums(resident):
            codebooks[row["position"], row["entry"]] = [int(x) // row["parts"] for x in row["sums"]]
        if k < rounds - 1:
            again = resident.mapInArrow(assign_to(codebooks), schema).persist()
            moved = F.col("entry") != F.col("before")
            # joining partitions without a shuffle keeps their number and leaves the others where they are
            resident = again.where(~moved).union(settled(again.where(moved))).coalesce(tasks)
            held.append(again)
    for table in held:
        table.unpersist()
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Usable vectors with ``code``, two hexadecimal digits for the nearest entry of each part, and ``error``, the
    sum of the squared distances to these entries. Columns of these names are replaced."""

    @F.arrow_udf("struct<code: string, error: bigint>")
    def coded(column: pa.Array) -> pa.Array:
        whole = whole_numbers(stacked(column))
        found = [nearest(parts, book) for parts, book in zip(np.split(whole, len(codebooks), axis=1), codebooks)]
        codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(e for _, e in found), pa.int64())],
                                          names=["code", "error"])

    keep = [c for c in vectors.columns if c not in ("code", "error")]
    return usable(vectors, vector_col).select(*keep, coded(F.col(vector_col)).alias("_coded")).select(*keep, "_coded.*")


def with_group_error(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows of the same label; null labels are one group."""
    totals = coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col(label_col).eqNullSafe(F.col("_label"))).drop("_label")
