"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays, personal data becomes surrogates, the
sources are mixed to target weights, and the texts are encoded as token ids. Each stage takes
``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes each one's result as Parquet to the
shared checkpoint folder and reads it back for the next, so a lost executor never repeats earlier stages.
All but the last stage return the columns of ``docs``, with ``n_chars`` brought up to date if it is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import mixing, queries, simhash, surrogates, toxicity
from tidemark.session import ensure_checkpoint_dir, new_workspace


def _same_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents the toxicity model doesn't reject; it learns from the labels that aren't held out.

    Null and empty texts are clean.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit(docs, labels.where(~queries.held_out(F.col("doc_id"))))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return toxicity.score(whole, model).where("predicted = 0").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Texts without words are copies of each other. Documents without an id stay, and so do all rows of an
    id of which one is kept.
    """
    ensure_checkpoint_dir(spark)
    dropped = simhash.near_duplicates(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    ensure_checkpoint_dir(spark)
    return _same_columns(surrogates.replace_entities(docs, queries.SURROGATE_KEY), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the order of the mix, once for each time they are taken."""
    ensure_checkpoint_dir(spark)
    return _same_columns(mixing.mix(docs).orderBy("slot"), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text with digests of them and of the text they decode to."""
    ensure_checkpoint_dir(spark)
    return queries.with_token_digests(docs.select("doc_id", "source", "text")).select(
        "doc_id", "source", "tokens", "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the files stay in a new folder of the checkpoint folder."""
    ensure_checkpoint_dir(spark)
    folder = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
