"""Runnable jobs over a folder of web documents.

Each function takes a SparkSession and the folder that holds the tables, one
Parquet dataset each: ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic).
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import (byte_pairs, decontamination, filter_audit, jaccard_join, mixing, ngram_model, page_text, quality_rules,
                            repeated_passages, secrets, sharding, token_counts)
from ledgerlens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other parts of the template."""
    return page_text.main_text(read(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    return mixing.mix(read(spark, data_dir, "documents")).drop("source")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its class of near-duplicates and the number of documents it is similar to."""
    return jaccard_join.join_similar(read(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every text under a model trained on four fifths of the documents."""
    return ngram_model.score_held_out_fifth(read(spark, data_dir, "documents"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words that a document before it has too."""
    return repeated_passages.passage_digest(read(spark, data_dir, "documents"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document in 40 shards of near-equal bytes."""
    return sharding.shard_manifest(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return quality_rules.quality_verdicts(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of how many items."""
    return decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many word pieces every document has."""
    return token_counts.token_counts(read(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where passwords, keys and other credentials stand in every document."""
    return secrets.secret_digest(read(spark, data_dir, "documents"))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair token ids and of the text that they decode to."""
    return byte_pairs.encoding_digest(read(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove per language in each of their 120 orders, and which labelled documents that costs."""
    return filter_audit.interactions(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
