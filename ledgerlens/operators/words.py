"""What defaulters spend on, by the words of their transaction descriptions."""

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions import amounts, text
from ledgerlens.operators import labels
from ledgerlens.operators.dealing import dealt
from ledgerlens.schemas import LABEL


def customer_words(txns: DataFrame) -> DataFrame:
    """One row per customer and description word with the sum of the negative amounts of its transactions.

    A word counts once per transaction.  Transactions are dealt to tasks by
    customer before they become words, so a task adds up the words of a few
    customers; those of a large customer are added up in several tasks first."""
    amount = amounts.clean_amount("amount")
    spent = txns.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.when(amount < 0, amount).alias("_debit"), text.clean_text_space("description").alias("_text"))
    words = dealt(spent, "customer_id").select(
        "customer_id", "_debit", F.explode(F.array_distinct(F.split("_text", " "))).alias("word"))
    return words.filter(F.col("word") != "").groupBy("customer_id", "word").agg(F.sum("_debit").alias("debit"))


def word_default_rates(txns: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per word: customers with it, their default rate, and what they spent in transactions with it.

    Customers are those whose first outcome in file order is not null.  As every
    customer has one row per word by now, counting customers needs no distinct,
    and a word that everyone has is again added up before the shuffle."""
    known = labels.first_label(outcomes).filter(F.col(LABEL).isNotNull())
    return customer_words(txns).join(known, "customer_id").groupBy("word").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col(LABEL).cast("double")).alias("default_rate"),
        F.coalesce(F.sum("debit"), F.lit(0.0)).alias("total_debit"))


# DuckDB statement of the rates, over views ``bank_txns`` and ``loan_outcomes``.
WORD_DEFAULT_RATES_SQL = f"""
WITH l AS (SELECT customer_id, defaulted_within_90d AS label FROM loan_outcomes WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_no) = 1),
     w AS (SELECT customer_id, label, CASE WHEN amount < 0 AND NOT isnan(amount) THEN amount END AS debit,
                  unnest(list_distinct(string_split({text.SQL_TEXT_SPACED}, ' '))) AS word
           FROM bank_txns JOIN l USING (customer_id) WHERE label IS NOT NULL),
     c AS (SELECT customer_id, word, any_value(label) AS label, sum(debit) AS debit FROM w WHERE word <> '' GROUP BY 1, 2)
SELECT word, count(*) AS customers, avg(label) AS default_rate, coalesce(sum(debit), 0.0) AS total_debit
FROM c GROUP BY word
"""
