"""Per-customer numeric features kept up to date one arrival day at a time.

The stored state per customer is mergeable: transaction id count, amount
count, total, sum of squared differences from the mean, debit and credit
totals.  Squared differences are merged through the means of both parts, so
the deviation stays accurate however many days are merged.

Each batch writes the new state of the customers whose transactions arrived on
its day to a folder named after the day, which counts only once its write
committed.  A day thus costs as much as its transactions, however many customers
there are.  The current state is the latest row of each customer; every so many
days it is copied to a snapshot, and a later run reads only the snapshot and the
days after it.  A restart resumes after the newest committed day, and a
committed day is never applied again, so no batch is skipped or repeated.
"""

import datetime
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlens.functions import amounts
from ledgerlens.sources import paths, sinks

KEY = "customer_id"
SUMS = ("n_ids", "n_amounts", "total", "spread", "debit", "credit")
STATE = f"{KEY} string, " + ", ".join(f"{c} {'bigint' if c in SUMS[:2] else 'double'}" for c in SUMS)
#: Days that may follow a snapshot before a new one is written.
SNAPSHOT_AFTER = 30


def partial_state(txns: DataFrame, by=()) -> DataFrame:
    """Mergeable state per customer (and per ``by`` columns) over some transactions."""
    amount = amounts.clean_amount("amount")
    debit, credit = amounts.signed_totals(amount)
    return txns.filter(F.col(KEY).isNotNull()).groupBy(*by, KEY).agg(
        F.count("transaction_id").alias("n_ids"),
        F.count(amount).alias("n_amounts"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total"),
        F.coalesce(F.var_pop(amount) * F.count(amount), F.lit(0.0)).alias("spread"),
        debit.alias("debit"), credit.alias("credit"))


def merge_states(state: DataFrame, part: DataFrame) -> DataFrame:
    """The state over the transactions of both, each with at most one row per customer."""
    rows = state.withColumn("_new", F.lit(0)).unionByName(part.withColumn("_new", F.lit(1)))

    def of(side, c):
        return F.coalesce(F.sum(F.when(F.col("_new") == side, F.col(c))), F.lit(0))

    n0, n1 = of(0, "n_amounts"), of(1, "n_amounts")
    between = F.when((n0 > 0) & (n1 > 0), F.pow(of(0, "total") / n0 - of(1, "total") / n1, F.lit(2.0)) * n0 * n1 / (n0 + n1))
    return rows.groupBy(KEY).agg(
        F.sum("n_ids").alias("n_ids"), F.sum("n_amounts").alias("n_amounts"), F.sum("total").alias("total"),
        (F.sum("spread") + F.coalesce(between, F.lit(0.0))).alias("spread"),
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))


def running_states(parts: DataFrame, by: str) -> DataFrame:
    """The state of each customer at the end of each of their ``by`` periods, from one partial state per period.

    A window per customer adds up at most one row per period, so a very active
    customer is no large group.  Squared differences are taken from the mean of
    the customer's first period until the running mean is known."""
    periods = Window.partitionBy(KEY).orderBy(by)
    so_far = periods.rowsBetween(Window.unboundedPreceding, 0)
    n, mean = F.col("n_amounts"), amounts.mean_amount(F.col("total"), F.col("n_amounts"))
    first_mean = F.first(mean, ignorenulls=True).over(so_far)
    shifted = parts.withColumn("_off", F.coalesce(mean - first_mean, F.lit(0.0)))
    running = shifted.select(
        KEY, by, *[F.sum(c).over(so_far).alias(c) for c in ("n_ids", "n_amounts", "total", "debit", "credit")],
        F.sum(F.col("spread") + n * F.col("_off") * F.col("_off")).over(so_far).alias("_squares"),
        F.sum(n * F.col("_off")).over(so_far).alias("_offsets"))
    spread = F.col("_squares") - F.when(n > 0, F.col("_offsets") * F.col("_offsets") / n).otherwise(F.lit(0.0))
    return running.select(KEY, by, *SUMS[:3], spread.alias("spread"), *SUMS[4:])


def features_from_state(state: DataFrame, keep=()) -> DataFrame:
    """The seven numeric features from the stored state (``keep`` columns follow the key)."""
    n, debit, credit = F.col("n_amounts"), F.col("debit"), F.col("credit")
    return state.select(
        KEY, *keep, F.col("n_ids").cast("bigint").alias("num_transactions"),
        amounts.mean_amount(F.col("total"), n).alias("avg_transaction_amount"),
        debit.alias("total_debit"), credit.alias("total_credit"), (credit + debit).alias("balance_change"),
        (F.abs(debit) / (credit + F.lit(1.0))).alias("debit_credit_amount_ratio"),
        F.when(n >= 2, F.sqrt(F.greatest(F.col("spread"), F.lit(0.0)) / (n - 1))).otherwise(F.lit(0.0))
        .alias("std_dev_amount"))


def day_folder(state_dir: str, day) -> str:
    """Where the version of an arrival day is stored."""
    return f"{state_dir}/state/day={day.isoformat()}"


def newest_committed_day(spark: SparkSession, state_dir: str):
    """Day of the newest state version whose write committed, or None."""
    listing = paths.read_parquet_or_none(spark, f"{state_dir}/state")
    if listing is None:
        return None
    found = {datetime.date.fromisoformat(m.group(1))
             for m in (re.search(r"/day=(\d{4}-\d{2}-\d{2})/", f) for f in listing.inputFiles()) if m}
    for d in sorted(found, reverse=True):
        if paths.committed(spark, day_folder(state_dir, d)):
            return d
    return None


def latest_states(spark: SparkSession, state_dir: str, last) -> DataFrame:
    """The state of every customer as of the committed day ``last``, with the day of its latest change."""
    schema = f"{STATE}, day date"
    # Later days belong to a write that was stopped.
    rows = spark.read.schema(schema).parquet(f"{state_dir}/state").filter(F.col("day") <= F.lit(last))
    copied = newest_committed_day(spark, f"{state_dir}/snapshots")
    if copied is not None and copied <= last:
        snapshot = spark.read.schema(STATE).parquet(day_folder(f"{state_dir}/snapshots", copied))
        if copied == last:
            return snapshot.withColumn("day", F.lit(copied))
        rows = rows.filter(F.col("day") > F.lit(copied)).unionByName(snapshot.withColumn("day", F.lit(copied)))
    latest = rows.groupBy(KEY).agg(F.max_by(F.struct(*SUMS, "day"), "day").alias("r"))
    return latest.select(KEY, "r.*")


def apply_arrival_days(spark: SparkSession, txns: DataFrame, state_dir: str, until=None,
                       snapshot_after: int = SNAPSHOT_AFTER) -> DataFrame:
    """Applies each arrival day's transactions in ascending order, one commit per day,
    resuming after the newest committed day.  ``until`` stops after that day.

    The new states of all pending days come from one grouped pass over the
    transactions, stored by day; each commit adds one day's changed customers.
    Returns the features of the newest committed state."""
    arrival = F.to_date("received_at")
    # One date per arrival day: a short list however large the table.
    days = [r[0] for r in txns.select(arrival.alias("d")).distinct().orderBy("d").collect()]
    last = newest_committed_day(spark, state_dir)
    pending = [d for d in days if (last is None or d > last) and (until is None or d <= until)]
    if pending:
        start = F.lit(pending[0]).cast("timestamp_ntz")
        stop = F.date_add(F.lit(pending[-1]), 1).cast("timestamp_ntz")
        window = txns.filter((F.col("received_at") >= start) & (F.col("received_at") < stop))
        parts = partial_state(window.withColumn("day", arrival), by=("day",))
        if last is not None:
            parts = parts.unionByName(latest_states(spark, state_dir, last))
        changed = running_states(parts, "day").filter(F.col("day") >= F.lit(pending[0]))
        by_day = f"{state_dir}/changes/{uuid.uuid4().hex}"
        sinks.write_parquet(changed, by_day, partition_by=["day"])
        stored = spark.read.schema(f"{STATE}, day date").parquet(by_day)
        for last in pending:
            sinks.write_parquet(stored.filter(F.col("day") == F.lit(last)).drop("day"), day_folder(state_dir, last))
        copied = newest_committed_day(spark, f"{state_dir}/snapshots")
        if copied is None or (last - copied).days >= snapshot_after:
            sinks.write_parquet(latest_states(spark, state_dir, last).drop("day"), day_folder(f"{state_dir}/snapshots", last))
    if last is None:
        return features_from_state(partial_state(txns.limit(0)))
    return features_from_state(latest_states(spark, state_dir, last))


def feature_history(txns: DataFrame) -> DataFrame:
    """Numeric features per customer as of the end of each arrival month with new rows.

    A row (customer, as_of_month) holds the features over every transaction
    of the customer received by the end of that month, and stays current
    until the customer's next row: a history for point-in-time training sets."""
    month = F.trunc(F.to_date("received_at"), "month")
    monthly = partial_state(txns.withColumn("as_of_month", month), by=("as_of_month",))
    return features_from_state(running_states(monthly, "as_of_month"), keep=("as_of_month",))


# DuckDB statement of the feature history, over a view ``bank_txns``.
CUSTOMER_FEATURE_HISTORY_SQL = """
WITH t AS (SELECT customer_id, transaction_id, CAST(date_trunc('month', received_at) AS DATE) AS m,
                  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
                  CAST(round(CASE WHEN isnan(amount) THEN NULL ELSE amount END * 100) AS BIGINT) AS c
           FROM bank_txns WHERE customer_id IS NOT NULL),
     k AS (SELECT DISTINCT customer_id, m AS as_of_month FROM t),
     g AS (SELECT k.customer_id, k.as_of_month, count(t.transaction_id) AS num_transactions,
                  CAST(sum(c) AS DOUBLE) / 100.0 / count(a) AS avg_transaction_amount,
                  CAST(coalesce(sum(c) FILTER (WHERE c < 0), 0) AS DOUBLE) / 100.0 AS total_debit,
                  CAST(coalesce(sum(c) FILTER (WHERE c > 0), 0) AS DOUBLE) / 100.0 AS total_credit,
                  coalesce(stddev_samp(a), 0.0) AS std_dev_amount
           FROM k JOIN t ON t.customer_id = k.customer_id AND t.m <= k.as_of_month
           GROUP BY 1, 2)
SELECT customer_id, as_of_month, num_transactions, avg_transaction_amount, total_debit, total_credit,
       total_credit + total_debit AS balance_change, abs(total_debit) / (total_credit + 1.0) AS debit_credit_amount_ratio,
       std_dev_amount
FROM g
"""
