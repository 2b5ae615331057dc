"""Writers for job outputs.

CSV output keeps values as they are (no trimming of white space) and quotes
with doubled quotes, so text round-trips through Spark's CSV reader, line breaks
included.  Every writer replaces what was at the target path; a job's callers
choose the path.
"""

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, sort_by=None) -> None:
    """Headered CSV; rows sorted by ``sort_by`` when given."""
    out = df.orderBy(*sort_by) if sort_by else df
    (out.write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", '""')
     .csv(path))


# Null marker for reading: never present in data, so only an unquoted empty
# field (how ``write_csv`` writes null) reads as null, while a quoted empty
# field reads as the empty string.
_READ_NULL_MARKER = "\u0000"


def read_csv(spark, path: str, schema) -> DataFrame:
    """Reads back a CSV written by ``write_csv`` with a known schema.

    A quoted value may hold line breaks, so each file is read by one task."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _READ_NULL_MARKER).option("emptyValue", "")
            .csv(path))


def write_csv_and_parquet(df: DataFrame, path: str, sort_by=None) -> DataFrame:
    """Computes ``df`` once, stores it as headered CSV at ``path`` and as Parquet beside it, and returns the latter.

    Later steps read the Parquet copy, whose files are split over many tasks."""
    write_parquet(df, f"{path}_parquet")
    stored = df.sparkSession.read.schema(df.schema).parquet(f"{path}_parquet")
    write_csv(stored, path, sort_by)
    return stored


def write_jsonl(df: DataFrame, path: str) -> None:
    """JSON Lines, one object per row; nulls are written as explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
