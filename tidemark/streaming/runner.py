"""Starting streaming writers with a chosen trigger, and small storage helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemark.sources.layers import file_system

DRAIN = "available_now"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = DRAIN,
          table: str | None = None, path: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with a checkpoint and a trigger.

    ``trigger``: ``"available_now"`` drains what is available and stops; ``None`` runs
    micro-batches back to back; any other text is a processing-time interval ("20 seconds").
    ``state_partitions`` deals the query's state out to at most so many partitions, from its first start on. Every trigger
    opens and commits all of them, so small triggers need few; without it the session's shuffle partitions count.
    """
    if state_partitions is not None:
        conf, setting = SparkSession.active().conf, "spark.sql.shuffle.partitions"
        held = conf.get(setting)
        conf.set(setting, str(min(int(held), state_partitions)))
        try:  # a query keeps the settings it was started with
            return start(writer, checkpoint, trigger, table, path)
        finally:
            conf.set(setting, held)
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == DRAIN:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    if table is not None:
        if path is not None:
            writer = writer.option("path", path)
        return writer.toTable(table)
    if path is not None:
        return writer.start(path)
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str, trigger: str | None = DRAIN,
        table: str | None = None, path: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start and, for drain-and-stop runs, wait until the available input is processed."""
    query = start(writer, checkpoint, trigger, table, path, state_partitions)
    if trigger == DRAIN:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def widen_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Add the columns of ``schema`` that an existing named table lacks; its old rows read NULL there.

    Call it before appending rows with new columns: an append alone writes them to files, but the table
    doesn't show them."""
    if spark.catalog.tableExists(table):
        present = {c.lower() for c in spark.read.table(table).columns}
        missing = [f for f in schema.fields if f.name.lower() not in present]
        if missing:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({columns})")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (outputs, checkpoints)."""
    hadoop_path, fs = file_system(spark, path)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)
