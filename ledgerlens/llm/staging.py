"""Intermediate tables in the shared checkpoint folder.

Writing a table and reading it back cuts the lineage: a lost executor costs a
re-read of finished files, not a recomputation of everything before them.
"""

import uuid

from pyspark.sql import DataFrame

from ledgerlens.session import job_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Every call has a folder of its own, also where the session names a folder for resumable runs."""
    spark = df.sparkSession
    path = job_folder(spark, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
