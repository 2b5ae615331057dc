"""The whole extended batch as one job.

Order of work: read both inputs (a missing input fails the job before any
output), write the quality reports of both, build the training set and write
it as headered CSV sorted by customer_id, then compute the distribution
summaries from the set as written.  Findings never stop the run.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import distributions, quality
from ledgerlens.plans import training_sets
from ledgerlens.sources import sinks

SUMMARIES = ("hist_txn_count", "hist_avg_amount", "kde_avg_amount", "credit_debit_by_label")


def write_extended_training_set(spark: SparkSession, txns: DataFrame, outcomes: DataFrame, out_dir: str) -> DataFrame:
    """Writes the reports, the training set and its summaries; returns the training set as written."""
    reports = quality.transactions_quality_report(txns).unionByName(quality.outcomes_quality_report(outcomes))
    sinks.write_parquet(reports, f"{out_dir}/quality_report")

    training = training_sets.extended_training_set(txns, outcomes)
    written = sinks.write_csv_and_parquet(training, f"{out_dir}/training_set", sort_by=["customer_id"])

    summaries = (
        distributions.histogram(spark, written, "num_transactions"),
        distributions.histogram(spark, written, "avg_transaction_amount", n_bins=20),
        distributions.gaussian_kde(spark, written, "avg_transaction_amount"),
        distributions.credit_debit_by_label(written),
    )
    for name, df in zip(SUMMARIES, summaries):
        sinks.write_parquet(df, f"{out_dir}/{name}")
    return written


def run_extended_batch(spark: SparkSession, txns: DataFrame, outcomes: DataFrame, out_dir: str) -> DataFrame:
    """Runs the batch into ``out_dir`` and returns one row per written artifact with its row count."""
    written = write_extended_training_set(spark, txns, outcomes, out_dir)
    counts = [("training_set", written.count())]
    # Parquet keeps its row counts in the file footers, so these read no rows.
    counts += [(name, spark.read.parquet(f"{out_dir}/{name}").count()) for name in ("quality_report",) + SUMMARIES]
    return spark.createDataFrame(counts, "artifact string, rows bigint")


def run_baseline_batch(spark: SparkSession, txns: DataFrame, outcomes: DataFrame, out_dir: str) -> DataFrame:
    """Writes the baseline training set as headered CSV and returns it as written."""
    return sinks.write_csv_and_parquet(training_sets.baseline_training_set(txns, outcomes), f"{out_dir}/training_set")
