"""From raw documents to shards of training data.

Each stage takes what the one before it kept.  Its result is written and read
again, so a lost executor never sets the pipeline back by more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, jaccard_join, mixing, quality_rules, sharding
from ledgerlens.llm.queries import read
from ledgerlens.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of every group of near-duplicates."""
    return jaccard_join.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.clean(docs, read(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops and repeats documents until the sources have their target weights."""
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard that each document belongs to."""
    return sharding.sharded(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "corpus_" + name.replace(" ", "_"))
    return docs
