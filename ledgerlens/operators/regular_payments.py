"""Income and commitments that come back month after month."""

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions import amounts, text
from ledgerlens.operators.dealing import PARTS, dealt

LEAST_MONTHS = 3


def regular_payments(txns: DataFrame, least_months: int = LEAST_MONTHS) -> DataFrame:
    """Unbroken runs of months in which a customer pays, or is paid by, the same payee.

    Copies of a line of an export file count once.  Transactions are reduced to
    months first, so the window that finds the runs orders one row per month."""
    amount = amounts.clean_amount("amount")
    rows = txns.filter(F.col("customer_id").isNotNull()).select(
        "source_file", "line_no", "customer_id", text.clean_text_space("description").alias("payee"), amount.alias("amount"),
        F.when(amount > 0, "credit").when(amount < 0, "debit").alias("direction"),
        F.trunc(F.to_date("txn_timestamp"), "month").alias("month"))
    kept = rows.filter(F.col("direction").isNotNull() & (F.col("payee") != ""))
    once = dealt(kept, "source_file", "line_no").dropDuplicates(["source_file", "line_no"])
    key = ["customer_id", "payee", "direction"]
    months = once.groupBy(*key, "month").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    # Months of one run keep the same distance to their place among the months of the key.
    number = F.year("month") * 12 + F.month("month")
    run = number - F.row_number().over(Window.partitionBy(*key).orderBy("month"))
    return (months.repartition(PARTS, *key).withColumn("run", run).groupBy(*key, "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.sum("n").alias("payments"),
        F.sum("total").alias("total_amount"), F.count(F.lit(1)).alias("_months"))
        .filter(F.col("_months") >= least_months).drop("run", "_months"))


# DuckDB statement of the payments, over a view ``bank_txns``.
REGULAR_PAYMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (source_file, line_no) customer_id, {text.SQL_TEXT_SPACED} AS payee, amount,
                  CASE WHEN amount > 0 THEN 'credit' ELSE 'debit' END AS direction, CAST(date_trunc('month', txn_timestamp) AS DATE) AS month
           FROM bank_txns WHERE customer_id IS NOT NULL AND NOT isnan(amount) AND amount <> 0),
     m AS (SELECT customer_id, payee, direction, month, count(*) AS n, sum(amount) AS total FROM t WHERE payee <> '' GROUP BY ALL),
     r AS (SELECT *, year(month) * 12 + month(month) - row_number() OVER (PARTITION BY customer_id, payee, direction ORDER BY month) AS run FROM m)
SELECT customer_id, payee, direction, min(month) AS first_month, max(month) AS last_month, CAST(sum(n) AS BIGINT) AS payments, sum(total) AS total_amount
FROM r GROUP BY customer_id, payee, direction, run HAVING count(*) >= {LEAST_MONTHS}
"""
