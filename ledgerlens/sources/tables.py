"""Reading the landing tables.

Each table is one Parquet dataset named after the table inside a data folder.
Readers return the stored columns unchanged; cleaning happens in the jobs so
that quality checks can see the data as it landed.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``data_dir``; fails at once when it is missing."""
    df = spark.read.parquet(table_path(data_dir, name))
    expected = schemas.SCHEMAS.get(name)
    if expected is not None:
        missing = [f.name for f in expected.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select(*[f.name for f in expected.fields])
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str):
    """Several tables at once, so a job fails before any output when one is missing."""
    return tuple(read_table(spark, data_dir, n) for n in names)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.TRANSACTIONS)


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.OUTCOMES)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.SCORE_REQUESTS)


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.MODEL_COEFFICIENTS)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, schemas.LANDING_CSV_LINES)
