from pyspark.sql import functions as F

from tidemark.streaming.runner import run


def test_a_query_keeps_its_state_in_as_many_partitions_as_asked(spark, tmp_path):
    spark.range(20).write.parquet(str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert int(before) > 2
    counts = spark.readStream.schema("id long").parquet(str(tmp_path / "in")).groupBy((F.col("id") % 5).alias("k")).count()
    for _ in range(2):
        run(counts.writeStream.outputMode("update").format("noop"), str(tmp_path / "checkpoint"), state_partitions=2)
    assert sorted(p.name for p in (tmp_path / "checkpoint/state/0").iterdir() if p.name.isdigit()) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
