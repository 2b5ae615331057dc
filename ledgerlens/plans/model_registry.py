"""Versions of the scoring model, of which exactly one is active.

A registry is a folder with two datasets that only ever grow: ``versions``
holds the coefficients of every model, ``switches`` one row per activation.  The
latest switch names the active version, so a new model becomes active and the
old one retired in the same moment, when the one file of that row appears.  A
job that stops before then leaves the old model active.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.operators import scoring

SWITCH = "number long, model_version string"


def _append(df: DataFrame, path: str) -> None:
    """Adds rows as a single file, which appears as a whole or not at all."""
    df.coalesce(1).write.mode("append").parquet(path)


def add_version(model: DataFrame, folder: str) -> None:
    """Adds a model, given as rows of the coefficient table, without activating it."""
    _append(model, f"{folder}/versions")


def activate(spark: SparkSession, version: str, folder: str) -> None:
    """Makes ``version`` the active model and retires the one before it."""
    last = spark.read.parquet(f"{folder}/switches").agg(F.max("number")).first()[0]
    _append(spark.createDataFrame([(last + 1, version)], SWITCH), f"{folder}/switches")


def models(spark: SparkSession, folder: str) -> DataFrame:
    """All versions as a coefficient table: 'active', 'retired' (was active before) or 'staged'."""
    switches = spark.read.schema(SWITCH).parquet(f"{folder}/switches")
    # One row per activation ever made.
    order = [r.model_version for r in switches.orderBy("number", "model_version").collect()]
    version = F.col("model_version")
    status = (F.when(version == order[-1], "active")
              .when(version.isin(order) | (F.col("status") == "retired"), "retired").otherwise("staged"))
    return spark.read.parquet(f"{folder}/versions").withColumn("status", status)
