"""Per-customer numeric features and keyword flags kept current as transactions stream in.

The aggregation keeps one state row per customer (lifetime totals never
expire, so there is no watermark); update mode emits only the customers a
micro-batch changed, and the changelog sink stores them per batch.  Rows are
never dropped for lateness.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import features
from ledgerlens.schemas import EXTENDED_FLAGS
from ledgerlens.streaming import common

COLUMNS = ("customer_id", "num_transactions", "avg_transaction_amount", "total_debit", "total_credit",
           "balance_change", "debit_credit_amount_ratio", "std_dev_amount") + EXTENDED_FLAGS


def customer_features(stream: DataFrame) -> DataFrame:
    """Streaming aggregate of the numeric features and substring flags per customer."""
    agg = features.prepared(stream).groupBy("customer_id").agg(*features.numeric_feature_aggs(), *features.extended_flag_aggs())
    return agg.select("customer_id", *features.numeric_feature_columns(), *EXTENDED_FLAGS)


def run(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    """Processes what has arrived, resuming from the checkpoint, and returns the current table."""
    out = f"{state_dir}/changes"
    writer = customer_features(stream).writeStream.outputMode("update").foreachBatch(common.changelog_writer(out))
    common.run_to_end(writer, f"{state_dir}/checkpoint", "customer_features")
    common.compact(spark, out, ["customer_id"], COLUMNS, SCHEMA)
    return current(spark, state_dir)


SCHEMA = ("customer_id string, num_transactions bigint, avg_transaction_amount double, total_debit double, "
          "total_credit double, balance_change double, debit_credit_amount_ratio double, std_dev_amount double, "
          "has_rent int, has_payroll int, has_netflix int, has_tesco int, has_bonus int")


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    return common.latest_versions(spark, f"{state_dir}/changes", ["customer_id"], COLUMNS, SCHEMA)
