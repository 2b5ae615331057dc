"""Reading headered CSV files (transactions and outcomes) as typed tables.

Files are read as text lines together with Spark's file metadata.  Each line
gets its 1-based number within its file without sorting the file: lines of one
input split are consecutive in ``monotonically_increasing_id`` order, so a
line's number is its position inside the split plus the line count of the
file's earlier splits.  Only the per-split counts (one row per split) are
windowed and joined back.  The numbered lines then go through the same parser as
uploaded files, so quoting, missing-value tokens, junk values and malformed
lines are handled the same way.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.sources import csv_lines


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the text files under ``path``.

    ``file_name`` is the full path, so files of one name in different folders stay apart."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per input split; adaptive execution broadcasts it when it is small.
    numbered = raw.join(offsets, ["file_name", "_block"])
    return numbered.select("file_name", (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
                           "line")


def read_transactions(spark: SparkSession, path: str):
    """(transactions, quarantined lines, parse failures) from headered transaction CSV files.

    The table carries ``source_file`` and ``line_no`` for file-order rules."""
    typed, quarantine, failures = csv_lines.transactions_from_lines(numbered_lines(spark, path), file_prefix="")
    return (typed.withColumnRenamed("file_name", "source_file")
            .withColumn("received_at", F.lit(None).cast("timestamp_ntz"))), quarantine, failures


def read_outcomes(spark: SparkSession, path: str):
    """(outcomes, quarantined lines, parse failures) from headered label CSV files."""
    typed, quarantine, failures = csv_lines.outcomes_from_lines(numbered_lines(spark, path), file_prefix="")
    return (typed.withColumnRenamed("file_name", "source_file")
            .withColumn("recorded_at", F.lit(None).cast("timestamp_ntz"))), quarantine, failures


def read_json_lines(spark: SparkSession, path: str, variant: str) -> DataFrame:
    """Scoring requests from JSON Lines files: one body per line, with the file and line that it came from."""
    lines = numbered_lines(spark, path)
    return lines.select(
        F.xxhash64("file_name", "line_no").alias("request_id"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(variant).alias("variant"),
        F.col("line").alias("body"), "file_name", "line_no")
