"""Daily per-customer spend by transaction time, with a lateness allowance.

A row counts in its (customer, calendar day of txn_timestamp) window only if
it arrives (received_at) before the window's end plus the allowance; other
rows go to a side output with their lateness.  Each micro-batch stores its own
partial sums per window, and readers add them up, so no window is ever closed
by the transaction time of another row: a transaction dated in the future
cannot push accepted rows out.  A window is final once a row has arrived at or
after its acceptance time.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions import amounts
from ledgerlens.sources import paths, sinks
from ledgerlens.streaming import common

KEYS = ("customer_id", "day")
COLUMNS = KEYS + ("txn_rows", "total_debit", "total_credit")
SCHEMA = "customer_id string, day date, txn_rows bigint, total_debit double, total_credit double"


def _deadline(day, allowed_hours: int):
    """The midnight that ends ``day`` plus the allowance, as wall-clock time."""
    return F.date_add(day, 1).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(allowed_hours))


def accepted_rows(rows: DataFrame, allowed_hours: int = 72) -> DataFrame:
    keyed = rows.filter(F.col("customer_id").isNotNull())
    return keyed.filter(F.col("received_at") < _deadline(F.to_date("txn_timestamp"), allowed_hours))


def late_rows(rows: DataFrame, allowed_hours: int = 72) -> DataFrame:
    """Rows that arrived after their window's acceptance time, with lateness in hours."""
    keyed = rows.filter(F.col("customer_id").isNotNull())
    late = keyed.filter(F.col("received_at") >= _deadline(F.to_date("txn_timestamp"), allowed_hours))
    micros = F.expr("timestampdiff(MICROSECOND, txn_timestamp, received_at)")
    return late.select("*", (micros / F.lit(3600e6)).alias("delay_hours"),
                       F.to_date("txn_timestamp").alias("day"))


def daily_windows(rows: DataFrame, allowed_hours: int = 72) -> DataFrame:
    """Counted rows and signed totals per window over some arrivals."""
    debit, credit = amounts.signed_totals(amounts.clean_amount("amount"))
    return accepted_rows(rows, allowed_hours).groupBy("customer_id", F.to_date("txn_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("txn_rows"), debit.alias("total_debit"), credit.alias("total_credit"))


def _batch_writer(state_dir: str, allowed_hours: int):
    """Writes a batch's partial sums, late rows and latest arrival under its batch id.

    A batch replayed after a stop replaces what it had written."""
    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_parquet(late_rows(batch, allowed_hours), f"{state_dir}/late/batch_id={batch_id}")
        sinks.write_parquet(batch.agg(F.max("received_at").alias("latest_arrival")),
                            f"{state_dir}/arrivals/batch_id={batch_id}")
        sinks.write_parquet(daily_windows(batch, allowed_hours), f"{state_dir}/windows/batch_id={batch_id}")
    return write


def run(spark: SparkSession, stream: DataFrame, state_dir: str, allowed_hours: int = 72) -> DataFrame:
    """Processes what has arrived (windows and late side output) and returns the windows."""
    writer = stream.writeStream.foreachBatch(_batch_writer(state_dir, allowed_hours))
    common.run_to_end(writer, f"{state_dir}/checkpoint_windows", "daily_spend_windows")
    common.compact(spark, f"{state_dir}/windows", KEYS, COLUMNS, SCHEMA, merge=common.summed_partials)
    return current(spark, state_dir)


def current(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every window with at least one counted row, over all arrivals so far."""
    return common.summed_partials(spark, f"{state_dir}/windows", KEYS, COLUMNS, SCHEMA)


def final_windows(spark: SparkSession, state_dir: str, allowed_hours: int = 72) -> DataFrame:
    """The windows whose acceptance time has passed by the latest arrival."""
    arrivals = paths.read_parquet_or_none(spark, f"{state_dir}/arrivals")
    latest = arrivals.agg(F.max("latest_arrival")).first()[0] if arrivals is not None else None
    return current(spark, state_dir).filter(
        _deadline(F.col("day"), allowed_hours) <= F.lit(latest).cast("timestamp_ntz"))
