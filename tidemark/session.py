"""Session settings the pipelines rely on.

All event dates are UTC calendar dates, so every job pins the session time zone to UTC
before it derives a date. Adaptive query execution stays on so that joins against small
dimensions become broadcasts only after Spark has measured them, and skewed shuffle
partitions (one load-test user holds a tenth of the clickstream) are split at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings every job expects; applied to a running session without restarting it.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state for deduplication and running aggregates can grow with the
    # number of keys; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Commit only the changes of a micro-batch instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys in the store would cost one more lookup for every row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the pipelines depend on (UTC first of all)."""
    for key, value in RUNTIME_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a setting that is fixed for this session keeps its value
            if key == "spark.sql.session.timeZone":
                raise
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; event and order dates are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def build_session(
    master: str = "local[*]",
    app_name: str = "tidemark",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster, leave ``master`` to the launcher and size ``shuffle_partitions`` so that
    one shuffle partition holds roughly 100-200 MB (for 100 TB of messages: tens of
    thousands of partitions, or let AQE coalesce from a high starting value).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in {**RUNTIME_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Streaming checkpoints, landed layers and rebuilt tables of a run live below it, so that
    a lost executor or a restarted driver finds them on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example with SparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the configured checkpoint folder; create a scratch one only in local mode."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        scratch = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
        spark.sparkContext.setCheckpointDir(scratch)
        return checkpoint_root(spark)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
