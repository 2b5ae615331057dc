"""Dealing rows to many tasks before they are grouped."""

from pyspark.sql import DataFrame, functions as F

#: Tasks that share the rows.  Up to 200 Spark writes the parts of a shuffle directly, without sorting them in memory.
PARTS = 200
#: Tasks that share the rows of one key.
SLICES = 16


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows, dealt by ``keys`` to so many tasks that each groups a small part of the table.

    Grouping right after a scan keeps the groups of a whole input split in
    memory, which are nearly all its rows when few rows are alike.  The rows of
    a frequent key go to several tasks, where a grouping adds them up."""
    return (rows.withColumn("_slice", F.spark_partition_id() % SLICES)
            .repartition(PARTS, *keys, "_slice").drop("_slice"))
