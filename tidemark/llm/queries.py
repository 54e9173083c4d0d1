"""Ready-made runs of the operators over a folder of tables (``documents``, ``embeddings``,
``labels``, ``conversations``). Each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    collocations,
    embeddings,
    kd_sharding,
    mixing,
    pseudo_likelihood,
    sentence_pieces,
    simhash,
    surrogates,
    toxicity,
    vector_codes,
)
from tidemark.session import ensure_checkpoint_dir


# Surrogates follow from this key; a release of data should use its own and keep it secret.
SURROGATE_KEY = "change this key for each release"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprints."""
    ensure_checkpoint_dir(spark)
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings among those of equal label."""
    ensure_checkpoint_dir(spark)
    return embeddings.near_duplicates(_table(spark, tables_dir, "embeddings"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by their id: their labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.SentenceModel:
    """The sentence model fitted on labelled documents that aren't held out."""
    labels = _table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(_table(spark, tables_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with its offending sentences."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, tables_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "offending")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    ensure_checkpoint_dir(spark)
    return mixing.plan_mix(_table(spark, tables_dir, "documents")).drop("text_hash")


def byte_bpe_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Add ``tokens``, ``n_tokens`` and digests of the ids and of the text decoded from them."""
    tokens = bpe.encode(docs, byte_bpe_file(), decoded_col="decoded")
    return tokens.select(*docs.columns, "tokens", F.size("tokens").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ensure_checkpoint_dir(spark)
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_digests(docs).drop("text", "tokens")


def metadata_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of near equal bytes."""
    ensure_checkpoint_dir(spark)
    return kd_sharding.assign(_table(spark, tables_dir, "documents"), shards=8)


def personal_data_surrogates(spark: SparkSession, tables_dir: str, key: str = SURROGATE_KEY) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    ensure_checkpoint_dir(spark)
    docs = surrogates.replace_entities(_table(spark, tables_dir, "documents"), key)
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    ensure_checkpoint_dir(spark)
    docs = pseudo_likelihood.with_words(_table(spark, tables_dir, "documents").select("doc_id", "text")).checkpoint()
    return pseudo_likelihood.score(docs, pseudo_likelihood.fit(docs))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of two or three words in each language."""
    ensure_checkpoint_dir(spark)
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def piece_model_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode_and_decode(docs, piece_model_file()).select(
        "doc_id", (F.octet_length("packed") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_part_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as four bytes, with its error and that of all vectors of its label."""
    vectors = _table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.fit(vectors)
    return vector_codes.with_group_error(vector_codes.encode(vectors, codebooks)).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))
