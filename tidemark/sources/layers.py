"""Layers (Parquet folders written by the jobs) and named tables, as batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_system(spark: SparkSession, path: str):
    """``path`` as Hadoop path, and the file system it is in."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing files and folders that match a path or glob, asked of the path's own file system."""
    path, fs = file_system(spark, pattern)
    found = fs.globStatus(path)
    return [status.getPath().toString() for status in found or []]


def read_layer(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Batch scan of a layer. A folder written by a streaming file sink is read through its
    commit log, so only committed files count. A layer that nothing was written to is empty."""
    if not matching_paths(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def stream_layer(
    spark: SparkSession, path: str, schema: T.StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files of a layer as a stream; partition columns (``event_date``) are recovered
    from directory names when they are part of ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.table(name)
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, name: str) -> DataFrame:
    """Rows appended to a named table, as a stream."""
    return spark.readStream.table(name)
