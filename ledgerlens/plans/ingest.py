"""Ingestion of manually uploaded CSV files into typed tables.

Each job writes the typed table, the quarantined lines (with file name, line
number and the raw line) and, for transactions, the count of values that
failed to parse per column.  Outputs are replaced as a whole, so a re-run of
the same uploads gives the same tables.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import training_sets
from ledgerlens.sources import csv_files, csv_lines, sinks


def run_transaction_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    typed, quarantine, failures = csv_lines.transactions_from_lines(lines)
    sinks.write_parquet(typed, f"{out_dir}/transactions")
    sinks.write_parquet(quarantine, f"{out_dir}/quarantine")
    sinks.write_parquet(failures, f"{out_dir}/parse_failures")
    return spark.read.parquet(f"{out_dir}/transactions")


def run_uploaded_training_set(spark: SparkSession, transaction_files: str, outcome_files: str, out_dir: str) -> DataFrame:
    """The extended training set from headered CSV files, written as sorted CSV and returned as written.

    Both arguments are paths or globs; a missing kind of file fails the job
    before any output.  Malformed lines go to the quarantine with file and line."""
    txns, bad_txns, _ = csv_files.read_transactions(spark, transaction_files)
    outs, bad_outs, _ = csv_files.read_outcomes(spark, outcome_files)
    sinks.write_parquet(bad_txns.unionByName(bad_outs), f"{out_dir}/quarantine")
    return sinks.write_csv_and_parquet(training_sets.extended_training_set(txns, outs), f"{out_dir}/training_set",
                                       sort_by=["customer_id"])


def run_outcome_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    typed, quarantine, failures = csv_lines.outcomes_from_lines(lines)
    sinks.write_parquet(typed, f"{out_dir}/outcomes")
    sinks.write_parquet(quarantine, f"{out_dir}/quarantine")
    sinks.write_parquet(failures, f"{out_dir}/parse_failures")
    return spark.read.parquet(f"{out_dir}/outcomes")
