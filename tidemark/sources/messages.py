"""Message envelopes from a broker topic or from landed envelope Parquet.

The envelope schema (``key, value, topic, partition, offset, timestamp``) is the transport
boundary: a Kafka subscription and a folder of envelope Parquet files are interchangeable
inputs to every job. Message tables are Parquet files or folders named ``<table>.parquet``
inside a tables folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import ENVELOPE, PRODUCT_MASTER
from tidemark.sources.layers import matching_paths

EVENT_MESSAGES = "event_messages"
PAYMENT_MESSAGES = "payment_messages"
ORDER_MESSAGES = "order_messages"
PRODUCT_MASTER_TABLE = "product_master"
# Stored bytes that one landing task should read at most.
TASK_BYTES = 64 << 20


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    For work that is heavy on each row, as payload parsing is: a table stored as one file with one
    row group would otherwise be parsed by a single task. Larger scans keep their splits.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, tables_dir: str, name: str, for_parsing: bool = False) -> DataFrame:
    """Batch scan of an envelope table under its fixed schema.

    ``for_parsing`` spreads the payloads of a small table over all cores (see :func:`spread`)."""
    messages = spark.read.schema(ENVELOPE).parquet(table_path(tables_dir, name))
    return spread(messages) if for_parsing else messages


def input_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or folder, asked of the path's own file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hadoop_path).getLength()


def file_count(spark: SparkSession, path: str) -> int:
    """Number of files of a table, asked of the path's own file system."""
    return len(matching_paths(spark, f"{path}/*.parquet")) or 1


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def stream_messages(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Stream of envelopes from landed Parquet (offline stand-in for a topic).

    A table stored as one file is streamed from its folder with a file-name filter, since a
    file stream source watches folders. ``min_partitions`` plays the part of the Kafka
    source's ``minPartitions``: the messages of a table with fewer files are spread over at least that many tasks, and over
    more where there are more than ``TASK_BYTES`` for each. A table of many files is read as it lies, without a shuffle.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if is_directory(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))
    if not min_partitions or file_count(spark, path) >= min_partitions:
        return stream
    return stream.repartition(max(min_partitions, -(-input_bytes(spark, path) // TASK_BYTES)))


def read_product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(PRODUCT_MASTER).parquet(table_path(tables_dir, PRODUCT_MASTER_TABLE))


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = False,
    username: str | None = None,
    password: str | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    Ingest jobs start at ``earliest`` and tolerate offsets lost to retention
    (``failOnDataLoss=false``); a tail job passes ``latest``. With a username, the client
    logs in with SASL_SSL / PLAIN. ``maxOffsetsPerTrigger`` bounds micro-batch size;
    ``minPartitions`` splits offset ranges over more tasks than the topic has partitions.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if username is not None:
        jaas = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password or ""}";'
        )
        options.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": jaas,
            }
        )
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_topic(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """Subscribe to a Kafka topic (needs the spark-sql-kafka package on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **kwargs)).load()
