"""Per-customer features from transactions.

All features group by ``customer_id`` (exact string match, null keys dropped)
in a single aggregation, so a scan of the transactions feeds one shuffle with
map-side partial aggregation.  A customer holding a large share of all rows is
therefore reduced to one partial row per input partition before the shuffle.
"""

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.functions import amounts, text
from ledgerlens.schemas import EXTENDED_FLAGS, MODEL_INPUTS

KEY = "customer_id"


def _keyed(txns: DataFrame) -> DataFrame:
    return txns.filter(F.col(KEY).isNotNull())


def prepared(txns: DataFrame, keep=()) -> DataFrame:
    """Transactions with a non-null key and the per-row values the aggregates use,
    computed once per row: the amount without NaN and the letters-only
    description.  Columns named in ``keep`` are carried through."""
    return _keyed(txns).select(
        KEY, "transaction_id", *keep,
        amounts.clean_amount("amount").alias("_amount"),
        text.letters_and_space_only("description").alias("_deleted"))


def numeric_feature_aggs():
    """Aggregate expressions of the numeric features over ``prepared`` rows."""
    debit, credit = amounts.signed_totals(F.col("_amount"))
    return [
        F.count("transaction_id").alias("num_transactions"),
        F.count("_amount").alias("_n_amounts"),
        F.sum("_amount").alias("_sum"),
        debit.alias("_debit"),
        credit.alias("_credit"),
        F.stddev_samp("_amount").alias("_std"),
    ]


def numeric_feature_columns():
    """Final projection of the seven numeric features from ``numeric_feature_aggs``."""
    total_debit = F.col("_debit")
    total_credit = F.col("_credit")
    return [
        F.col("num_transactions"),
        amounts.mean_amount(F.col("_sum"), F.col("_n_amounts")).alias("avg_transaction_amount"),
        total_debit.alias("total_debit"),
        total_credit.alias("total_credit"),
        (total_credit + total_debit).alias("balance_change"),
        (F.abs(total_debit) / (total_credit + F.lit(1.0))).alias("debit_credit_amount_ratio"),
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_dev_amount"),
    ]


def extended_flag_conditions() -> dict:
    """By flag, whether the letters-only description of a ``prepared`` row has one of its keywords."""
    return {name: text.contains_any(F.col("_deleted"), pats) for name, pats in text.EXTENDED_KEYWORDS.items()}


def extended_flag_aggs():
    """Substring keyword flags over ``prepared`` rows."""
    return [text.flag_max(found).alias(name) for name, found in extended_flag_conditions().items()]


def baseline_flag_conditions(spaced: Column) -> dict:
    """By flag, whether a spaced description has its keyword as a whole word."""
    return {name: text.has_word(spaced, word) for name, word in text.BASELINE_KEYWORDS.items()}


def baseline_flag_aggs(spaced: Column):
    """Whole-word keyword flags over the spaced description."""
    return [text.flag_max(found).alias(name) for name, found in baseline_flag_conditions(spaced).items()]


def prepared_baseline(txns: DataFrame, keep=()) -> DataFrame:
    """Transactions with a non-null key, the amount without NaN and the spaced description."""
    return _keyed(txns).select(KEY, "transaction_id", *keep, amounts.clean_amount("amount").alias("_amount"),
                               text.clean_text_space("description").alias("_spaced"))


def numeric_features(txns: DataFrame) -> DataFrame:
    """Seven numeric spending features per customer.

    Every row counts, copies and re-sent ids included; NaN amounts are null.
    num_transactions counts non-null transaction ids; averages and deviations
    skip null amounts; totals are 0 when a customer has none of that sign; the
    deviation is 0 with fewer than two amounts."""
    agg = prepared(txns).groupBy(KEY).agg(*numeric_feature_aggs())
    return agg.select(KEY, *numeric_feature_columns())


def text_flags(txns: DataFrame) -> DataFrame:
    """Five substring keyword flags per customer (extended rules)."""
    return prepared(txns).groupBy(KEY).agg(*extended_flag_aggs())


def customer_features(txns: DataFrame) -> DataFrame:
    """Numeric features and substring flags of each customer in one aggregation."""
    agg = prepared(txns).groupBy(KEY).agg(*numeric_feature_aggs(), *extended_flag_aggs())
    return agg.select(KEY, *numeric_feature_columns(), *EXTENDED_FLAGS)


LINE_BLOCK = 4096


def _ordered_join(order_col: str, text_col: str) -> Column:
    """Aggregate: the group's texts joined with one space in ascending ``order_col``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(order_col), F.col(text_col).alias("t")))),
                                    lambda x: x["t"]), " ")


def baseline_features(txns: DataFrame, with_text: bool = True) -> DataFrame:
    """Baseline features per customer: counts, totals, mean, joined text, word flags.

    ``all_desc`` joins the customer's spaced descriptions in (source_file,
    line_no) order.  It is assembled in three steps: per customer, export file
    and block of ``LINE_BLOCK`` lines; then per customer and file; then per
    customer across files.  Each step joins a bounded number of pieces, so no
    task sorts all rows of a large customer, though the final text is as long
    as the customer's descriptions.  The keyword flags are taken row by row, so
    they never depend on the joined text; ``with_text=False`` skips the text
    where only the model inputs are needed."""
    keyed = prepared_baseline(txns, keep=("source_file", "line_no"))
    debit, credit = amounts.signed_totals(F.col("_amount"))
    flag_names = list(text.BASELINE_KEYWORDS)
    partial = [
        F.count("transaction_id").alias("_n_ids"),
        F.count("_amount").alias("_n_amounts"),
        F.sum("_amount").alias("_sum"),
        debit.alias("_debit"),
        credit.alias("_credit"),
        *baseline_flag_aggs(F.col("_spaced")),
    ]

    def merge(*extra):
        return [F.sum("_n_ids").alias("_n_ids"), F.sum("_n_amounts").alias("_n_amounts"),
                F.sum("_sum").alias("_sum"), F.sum("_debit").alias("_debit"),
                F.sum("_credit").alias("_credit"), *[F.max(f).alias(f) for f in flag_names], *extra]

    if with_text:
        blocks = (keyed.withColumn("_block", F.floor(F.col("line_no") / LINE_BLOCK))
                  .groupBy(KEY, "source_file", "_block").agg(*partial, _ordered_join("line_no", "_spaced").alias("_text")))
        files = blocks.groupBy(KEY, "source_file").agg(*merge(_ordered_join("_block", "_text").alias("_text")))
        per_customer = files.groupBy(KEY).agg(*merge(_ordered_join("source_file", "_text").alias("all_desc")))
    else:
        per_customer = keyed.groupBy(KEY).agg(*partial)
    cols = [
        F.col(KEY),
        F.col("_n_ids").cast("bigint").alias("txn_count"),
        F.col("_debit").alias("total_debit"),
        F.col("_credit").alias("total_credit"),
        amounts.mean_amount(F.col("_sum"), F.col("_n_amounts")).alias("avg_amount"),
    ]
    if with_text:
        cols.append(F.col("all_desc"))
    cols += [F.col(f).cast("int").alias(f) for f in flag_names]
    return per_customer.select(*cols)


def word_flags(txns: DataFrame) -> DataFrame:
    """Baseline text features per customer: joined spaced text and whole-word flags."""
    feats = baseline_features(txns, with_text=True)
    return feats.select(KEY, "all_desc", *text.BASELINE_KEYWORDS)


def model_inputs(txns: DataFrame) -> DataFrame:
    """The nine model inputs of every customer, as the baseline set defines them."""
    return baseline_features(txns, with_text=False)


def keyword_disagreement(txns: DataFrame) -> DataFrame:
    """Customers and keywords where substring and whole-word rules differ.

    Both rule sets are evaluated in the same single aggregation."""
    rows = _keyed(txns).select(KEY, text.letters_and_space_only("description").alias("_deleted"),
                               text.clean_text_space("description").alias("_spaced"))
    agg = rows.groupBy(KEY).agg(*extended_flag_aggs(), *baseline_flag_aggs(F.col("_spaced")))
    pairs = [("rent", "has_rent", "kw_rent"), ("payroll", "has_payroll", "kw_payroll"),
             ("netflix", "has_netflix", "kw_netflix"), ("tesco", "has_tesco", "kw_tesco"),
             ("bonus", "has_bonus", "kw_bonus")]
    stacked = agg.select(
        KEY,
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("keyword"), F.col(e).alias("extended_flag"), F.col(b).alias("baseline_flag"))
            for k, e, b in pairs])).alias("p"))
    return (stacked.select(KEY, "p.keyword", "p.extended_flag", "p.baseline_flag")
            .filter(F.col("extended_flag") != F.col("baseline_flag")))


def cleaned_descriptions(txns: DataFrame) -> DataFrame:
    """Each transaction row with both cleaned forms of its description."""
    return txns.select(
        "source_file", "line_no", "description",
        text.clean_text_delete("description").alias("text_deleted"),
        text.clean_text_space("description").alias("text_spaced"))


def distinct_customers(txns: DataFrame) -> DataFrame:
    """Distinct non-null customer keys, compared exactly."""
    return _keyed(txns).select(KEY).distinct()


# DuckDB statements of the results above, over a view ``bank_txns``.
_SQL_CLEAN_TXNS = (
    "WITH t AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a, "
    "CAST(round(CASE WHEN isnan(amount) THEN NULL ELSE amount END * 100) AS BIGINT) AS c "
    "FROM bank_txns WHERE customer_id IS NOT NULL)\n")

CUSTOMER_NUMERIC_FEATURES_SQL = _SQL_CLEAN_TXNS + """
, g AS (
  SELECT customer_id, count(transaction_id) AS num_transactions,
         CAST(sum(c) AS DOUBLE) / 100.0 / count(a) AS avg_transaction_amount,
         CAST(coalesce(sum(c) FILTER (WHERE c < 0), 0) AS DOUBLE) / 100.0 AS total_debit,
         CAST(coalesce(sum(c) FILTER (WHERE c > 0), 0) AS DOUBLE) / 100.0 AS total_credit,
         coalesce(stddev_samp(a), 0.0) AS std_dev_amount
  FROM t GROUP BY customer_id)
SELECT customer_id, num_transactions, avg_transaction_amount, total_debit, total_credit,
       total_credit + total_debit AS balance_change,
       abs(total_debit) / (total_credit + 1.0) AS debit_credit_amount_ratio,
       std_dev_amount
FROM g
"""

CUSTOMER_TEXT_FLAGS_SQL = """
WITH t AS (SELECT customer_id, """ + text.SQL_TEXT_DELETED + """ AS d
           FROM bank_txns WHERE customer_id IS NOT NULL)
SELECT customer_id,
       CAST(coalesce(max(CASE WHEN d LIKE '%rent%' THEN 1 ELSE 0 END), 0) AS INTEGER) AS has_rent,
       CAST(coalesce(max(CASE WHEN d LIKE '%payroll%' OR d LIKE '%upwork%' OR d LIKE '%payout%' THEN 1 ELSE 0 END), 0) AS INTEGER) AS has_payroll,
       CAST(coalesce(max(CASE WHEN d LIKE '%netflix%' THEN 1 ELSE 0 END), 0) AS INTEGER) AS has_netflix,
       CAST(coalesce(max(CASE WHEN d LIKE '%tesco%' THEN 1 ELSE 0 END), 0) AS INTEGER) AS has_tesco,
       CAST(coalesce(max(CASE WHEN d LIKE '%bonus%' THEN 1 ELSE 0 END), 0) AS INTEGER) AS has_bonus
FROM t GROUP BY customer_id
"""

CUSTOMER_WORD_FLAGS_SQL = """
WITH t AS (SELECT customer_id, source_file, line_no, """ + text.SQL_TEXT_SPACED + """ AS s
           FROM bank_txns WHERE customer_id IS NOT NULL)
SELECT customer_id,
       string_agg(s, ' ' ORDER BY source_file, line_no) AS all_desc,
       CAST(max(CASE WHEN list_contains(string_split(s, ' '), 'rent') THEN 1 ELSE 0 END) AS INTEGER) AS kw_rent,
       CAST(max(CASE WHEN list_contains(string_split(s, ' '), 'netflix') THEN 1 ELSE 0 END) AS INTEGER) AS kw_netflix,
       CAST(max(CASE WHEN list_contains(string_split(s, ' '), 'tesco') THEN 1 ELSE 0 END) AS INTEGER) AS kw_tesco,
       CAST(max(CASE WHEN list_contains(string_split(s, ' '), 'payroll') THEN 1 ELSE 0 END) AS INTEGER) AS kw_payroll,
       CAST(max(CASE WHEN list_contains(string_split(s, ' '), 'bonus') THEN 1 ELSE 0 END) AS INTEGER) AS kw_bonus
FROM t GROUP BY customer_id
"""

KEYWORD_FLAG_DISAGREEMENT_SQL = """
WITH e AS (""" + CUSTOMER_TEXT_FLAGS_SQL + """),
     b AS (""" + CUSTOMER_WORD_FLAGS_SQL + """),
     j AS (SELECT * FROM e JOIN b USING (customer_id)),
     u AS (
       SELECT customer_id, 'rent' AS keyword, has_rent AS extended_flag, kw_rent AS baseline_flag FROM j
       UNION ALL SELECT customer_id, 'payroll', has_payroll, kw_payroll FROM j
       UNION ALL SELECT customer_id, 'netflix', has_netflix, kw_netflix FROM j
       UNION ALL SELECT customer_id, 'tesco', has_tesco, kw_tesco FROM j
       UNION ALL SELECT customer_id, 'bonus', has_bonus, kw_bonus FROM j)
SELECT * FROM u WHERE extended_flag <> baseline_flag
"""

CLEAN_DESCRIPTIONS_SQL = """
SELECT source_file, line_no, description,
       """ + text.SQL_TEXT_DELETED + """ AS text_deleted,
       """ + text.SQL_TEXT_SPACED + """ AS text_spaced
FROM bank_txns
"""

DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM bank_txns WHERE customer_id IS NOT NULL
"""


# Extended training-set columns under the names the scoring model takes.
EXTENDED_TO_MODEL_INPUTS = {
    "num_transactions": "txn_count", "total_debit": "total_debit", "total_credit": "total_credit",
    "avg_transaction_amount": "avg_amount", "has_rent": "kw_rent", "has_netflix": "kw_netflix",
    "has_tesco": "kw_tesco", "has_payroll": "kw_payroll", "has_bonus": "kw_bonus",
}


def extended_as_model_inputs(training_set: DataFrame, keep=("customer_id",)) -> DataFrame:
    """Extended features renamed to the nine model inputs, bound by name, in model order.

    The substring flags stand in for the whole-word flags, so scores differ
    from scoring the baseline features."""
    by_input = {v: k for k, v in EXTENDED_TO_MODEL_INPUTS.items()}
    return training_set.select(*keep, *[F.col(by_input[n]).alias(n) for n in MODEL_INPUTS])


def drop_copies(txns: DataFrame) -> DataFrame:
    """Transactions without repeated deliveries of a file line.

    Copies share (source_file, line_no); one row per pair is kept.  Re-sent
    ids with a different amount come from other lines and stay.  Features
    count every row unless a job asks for this first."""
    return txns.dropDuplicates(["source_file", "line_no"])
