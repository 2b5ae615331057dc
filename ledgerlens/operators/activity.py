"""Spending over time and arrival behaviour of the daily export files.

Per-customer time series are first reduced to one row per customer and day
(or month) with partial aggregation, so the trailing-window step works on at
most one row per customer-day however many transactions a customer has.
"""

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions import amounts

KEY = "customer_id"
HOUR_MICROS = 3600 * 1_000_000


def monthly_spend(txns: DataFrame) -> DataFrame:
    """Rows, debit and credit totals and null amounts per customer and calendar month."""
    debit, credit = amounts.signed_totals(amounts.clean_amount("amount"))
    month = F.trunc(F.to_date("txn_timestamp"), "month")
    agg = txns.filter(F.col(KEY).isNotNull()).groupBy(KEY, month.alias("month")).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        debit.alias("_d"), credit.alias("_c"),
        F.count_if(amounts.clean_amount("amount").isNull()).alias("null_amounts"))
    return agg.select(KEY, "month", "txn_rows", F.col("_d").alias("total_debit"),
                      F.col("_c").alias("total_credit"), "null_amounts")


def rolling_30d(txns: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day features per customer for each day the customer transacts.

    The window of a day holds the customer's rows dated from day - (days - 1)
    to the day itself."""
    amount = amounts.clean_amount("amount")
    debit, credit = amounts.signed_totals(amount)
    daily = txns.filter(F.col(KEY).isNotNull()).groupBy(KEY, F.to_date("txn_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(amount).alias("_n"),
        F.sum(amount).alias("_sum"), debit.alias("_d"), credit.alias("_c"))
    w = Window.partitionBy(KEY).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        KEY, "day",
        F.sum("_rows").over(w).alias("txn_rows_30d"),
        F.sum("_n").over(w).alias("_n30"),
        F.sum("_sum").over(w).alias("_sum30"),
        F.sum("_d").over(w).alias("_d30"),
        F.sum("_c").over(w).alias("_c30"))
    return rolled.select(
        KEY, "day", F.col("txn_rows_30d").cast("bigint").alias("txn_rows_30d"),
        F.col("_d30").alias("total_debit_30d"),
        F.col("_c30").alias("total_credit_30d"),
        amounts.mean_amount(F.col("_sum30"), F.col("_n30")).alias("avg_amount_30d"))


def delay_micros(later: str, earlier: str):
    """Microseconds from ``earlier`` to ``later`` (wall-clock, no time zone)."""
    return F.expr(f"timestampdiff(MICROSECOND, {earlier}, {later})")


def late_arrivals(txns: DataFrame) -> DataFrame:
    """Per day of transaction time: rows, rows over 48 and 72 hours late, largest delay."""
    d = delay_micros("received_at", "txn_timestamp")
    return txns.groupBy(F.to_date("txn_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(d > 48 * HOUR_MICROS).alias("late_48h"),
        F.count_if(d > 72 * HOUR_MICROS).alias("late_72h"),
        (F.max(d) / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"))


def source_file_audit(txns: DataFrame) -> DataFrame:
    """Per export file: rows, distinct lines, replayed rows, null amounts, late rows, arrival range."""
    d = delay_micros("received_at", "txn_timestamp")
    agg = txns.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count_if(amounts.clean_amount("amount").isNull()).alias("null_amounts"),
        F.count_if(d > 48 * HOUR_MICROS).alias("late_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return agg.select("source_file", "rows", "distinct_lines",
                      (F.col("rows") - F.col("distinct_lines")).alias("replayed_rows"),
                      "null_amounts", "late_rows", "first_received", "last_received")


def approx_amount_quartiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of amounts from a mergeable sketch: rank error at most n / accuracy."""
    a = amounts.clean_amount("amount")
    q = txns.agg(F.percentile_approx(a, [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def approx_distinct_customers(txns: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Distinct customers from a HyperLogLog++ sketch with relative deviation ``rsd``.

    0.008 gives 2^15 registers: a standard error near 0.6%, so a 2% error
    bound sits about 3.5 standard errors out."""
    return txns.agg(F.approx_count_distinct(KEY, rsd).cast("bigint").alias("distinct_customers"))


# DuckDB statements of the results above, over a view ``bank_txns``.
_SQL_ROWS = ("(SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a, "
             "CAST(round(CASE WHEN isnan(amount) THEN NULL ELSE amount END * 100) AS BIGINT) AS c FROM bank_txns)")

CUSTOMER_MONTHLY_SPEND_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', txn_timestamp) AS DATE) AS month, count(*) AS txn_rows,
       CAST(coalesce(sum(c) FILTER (WHERE c < 0), 0) AS DOUBLE) / 100.0 AS total_debit,
       CAST(coalesce(sum(c) FILTER (WHERE c > 0), 0) AS DOUBLE) / 100.0 AS total_credit,
       count(*) FILTER (WHERE a IS NULL) AS null_amounts
FROM {_SQL_ROWS} WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""

ROLLING_30D_CUSTOMER_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, CAST(txn_timestamp AS DATE) AS day FROM bank_txns WHERE customer_id IS NOT NULL),
     t AS (SELECT customer_id, CAST(txn_timestamp AS DATE) AS tday, a, c FROM {_SQL_ROWS} WHERE customer_id IS NOT NULL)
SELECT d.customer_id, d.day, count(*) AS txn_rows_30d,
       CAST(coalesce(sum(c) FILTER (WHERE c < 0), 0) AS DOUBLE) / 100.0 AS total_debit_30d,
       CAST(coalesce(sum(c) FILTER (WHERE c > 0), 0) AS DOUBLE) / 100.0 AS total_credit_30d,
       CAST(sum(c) AS DOUBLE) / 100.0 / count(a) AS avg_amount_30d
FROM d JOIN t ON t.customer_id = d.customer_id AND t.tday BETWEEN d.day - INTERVAL 29 DAY AND d.day
GROUP BY 1, 2
"""

_SQL_DELAY = "(epoch_us(received_at) - epoch_us(txn_timestamp))"

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT CAST(txn_timestamp AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE {_SQL_DELAY} > 48 * 3600000000) AS late_48h,
       count(*) FILTER (WHERE {_SQL_DELAY} > 72 * 3600000000) AS late_72h,
       max({_SQL_DELAY}) / 3600000000.0 AS max_delay_hours
FROM bank_txns GROUP BY 1
"""

SOURCE_FILE_AUDIT_SQL = f"""
SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS replayed_rows,
       count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS null_amounts,
       count(*) FILTER (WHERE {_SQL_DELAY} > 48 * 3600000000) AS late_rows,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM bank_txns GROUP BY 1
"""
