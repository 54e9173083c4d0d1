import math
import os

import pytest
from pyspark.sql import SparkSession

from tidemark.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the message tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("local[4]", "tidemark-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def canon(rows) -> list[tuple]:
    """Rows as sortable tuples; NaN made comparable, arrays as tuples."""
    def value(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)


def same_rows(left, right) -> bool:
    return canon(left.collect()) == canon(right.select(*left.columns).collect())
