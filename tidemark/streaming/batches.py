"""Outputs of ``foreachBatch`` jobs whose readers switch from one state to the next at once.

Every micro-batch writes a folder of its own. Which folders make up the table stands in a numbered list below
``_lists``; a reader opens the newest list, so it sees a new folder only when that is complete, and all
changes of one list together. A folder's name begins with the id that Spark gave the job's checkpoint. A
job that starts over with a new checkpoint therefore never mixes with, or hides behind, what an earlier one left.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.layers import file_system, matching_paths


def _lists(spark: SparkSession, path: str) -> list[str]:
    return sorted(matching_paths(spark, f"{path.rstrip('/')}/_lists/*.json"), key=lambda p: p.rsplit("/", 1)[1])


def _read_json(spark: SparkSession, path: str) -> dict:
    hadoop_path, fs = file_system(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def listed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders that make up the table at ``path`` now; none before the first list."""
    lists = _lists(spark, path)
    return _read_json(spark, lists[-1])["folders"] if lists else []


def list_folders(spark: SparkSession, path: str, folders: list[str]) -> None:
    """Let readers of ``path`` see exactly ``folders`` from now on.

    The list is written aside and then renamed. Each table has one writer at a time; where a second one took the
    same number, the rename fails and so does the job."""
    lists = _lists(spark, path)
    number = int(lists[-1].rsplit("/", 1)[1].removesuffix(".json")) + 1 if lists else 0
    target, fs = file_system(spark, f"{path.rstrip('/')}/_lists/{number:012d}.json")
    aside, _ = file_system(spark, f"{path.rstrip('/')}/_lists/.{number:012d}.tmp")
    stream = fs.create(aside, True)
    stream.write(bytearray(json.dumps({"folders": folders}).encode()))
    stream.close()
    if fs.exists(target) or not fs.rename(aside, target):
        raise RuntimeError(f"another job writes to {path}")


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the streaming query when this checkpoint was new."""
    return _read_json(spark, f"{checkpoint.rstrip('/')}/metadata")["id"]


def write_snapshot(batch: DataFrame, path: str, checkpoint: str, batch_id: int) -> str:
    """Replace the snapshot at ``path`` by ``batch``; returns the new folder's name. A replay writes the same again."""
    spark = batch.sparkSession
    folder = f"{checkpoint_id(spark, checkpoint)}-{batch_id:012d}"
    batch.write.mode("overwrite").parquet(f"{path}/{folder}")
    list_folders(spark, path, [folder])
    return folder


def write_changes(batch: DataFrame, path: str, checkpoint: str, batch_id: int) -> None:
    """Add ``batch`` to the change rows at ``path``; those of another checkpoint are no longer listed."""
    spark = batch.sparkSession
    writer = checkpoint_id(spark, checkpoint)
    folder = f"{writer}-{batch_id:012d}"
    batch.write.mode("overwrite").parquet(f"{path}/{folder}")
    held = [name for name in listed_folders(spark, path) if name.startswith(writer)]
    list_folders(spark, path, held if folder in held else [*held, folder])


def read_listed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows of the folders listed now; empty if nothing is listed yet."""
    folders = [f"{path.rstrip('/')}/{name}" for name in listed_folders(spark, path)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
