"""Transactions without the defects that the quality checks find."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.functions import amounts, ids, text
from ledgerlens.sources import sinks

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Prefix and digits of each id's standard form.
ID_FORMS = {"transaction_id": ("T", 10), "customer_id": ("CUST_", 8)}


def repaired_id(name: str) -> Column:
    """The id without white space at its ends and with ASCII letters in upper case."""
    trimmed = F.regexp_replace(name, f"^[{text.WHITESPACE_CLASS}]+|[{text.WHITESPACE_CLASS}]+\\z", "")
    return F.translate(trimmed, LETTERS, LETTERS.upper())


def repaired(txns: DataFrame) -> DataFrame:
    """Rows with repaired ids, amount and type, and the reason why a row belongs nowhere (null if it does).

    NaN amounts become null.  The sign of the amount decides the type; without
    one the stored type is kept in lower case."""
    amount = amounts.clean_amount("amount")
    kind = F.when(amount > 0, "credit").when(amount < 0, "debit").otherwise(F.lower("txn_type"))
    changed = {**{c: repaired_id(c) for c in ID_FORMS}, "amount": amount, "txn_type": kind}
    rows = txns.select(*[changed.get(c, F.col(c)).alias(c) for c in txns.columns])
    return rows.withColumn("reason", F.coalesce(*[
        F.when(~F.coalesce(ids.is_standard_id(c, prefix, digits), F.lit(False)), f"invalid:{c}") for c, (prefix, digits) in ID_FORMS.items()]))


def latest_arrivals(rows: DataFrame) -> DataFrame:
    """One row per transaction id: the greatest (received_at, source_file, line_no)."""
    rest = [c for c in rows.columns if c != "transaction_id"]
    return rows.groupBy("transaction_id").agg(
        F.max_by(F.struct(*rest), F.struct("received_at", "source_file", "line_no")).alias("r")).select("transaction_id", "r.*")


def run_cleansing(spark: SparkSession, txns: DataFrame, out_dir: str) -> DataFrame:
    """Writes the cleansed table and the quarantined rows with their reason; returns the table.

    Cleansing a cleansed table changes nothing."""
    rows = repaired(txns)
    sinks.write_parquet(rows.filter(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    sinks.write_parquet(latest_arrivals(rows.filter(F.col("reason").isNull()).drop("reason")), f"{out_dir}/transactions")
    return spark.read.parquet(f"{out_dir}/transactions")


# DuckDB statement of the cleansed table, over a view ``bank_txns``.
CLEANSED_TRANSACTIONS_SQL = f"""
WITH r AS (SELECT * REPLACE (
             {", ".join(f"translate(regexp_replace({c}, '^[{text.WHITESPACE_CLASS}]+|[{text.WHITESPACE_CLASS}]+$', '', 'g'), '{LETTERS}', '{LETTERS.upper()}') AS {c}" for c in ID_FORMS)},
             CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
             CASE WHEN amount > 0 AND NOT isnan(amount) THEN 'credit' WHEN amount < 0 THEN 'debit' ELSE lower(txn_type) END AS txn_type)
           FROM bank_txns)
SELECT * FROM r WHERE regexp_full_match(transaction_id, 'T[0-9]{{10}}') AND regexp_full_match(customer_id, 'CUST_[0-9]{{8}}')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
"""
