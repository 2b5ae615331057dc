"""Default outcomes: de-duplication, corrections and coverage.

Outcome rows are ordered within a customer either by file position
(``source_file``, ``line_no``) or by recording time.  Picking one row per
customer is written as ``min_by``/``max_by`` aggregates rather than a ranking
window, so it aggregates partially before the shuffle and a customer with many
rows never has to be sorted in one task.
"""

from pyspark.sql import DataFrame, functions as F

from ledgerlens.schemas import LABEL

KEY = "customer_id"
OUTCOME_COLUMNS = ("customer_id", "defaulted_within_90d", "recorded_at", "source_file", "line_no")


def first_outcome(outcomes: DataFrame) -> DataFrame:
    """One outcome row per customer: the first in file order, null label kept."""
    order = F.struct("source_file", "line_no")
    row = F.struct(*OUTCOME_COLUMNS[1:])
    picked = outcomes.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min_by(row, order).alias("r"))
    return picked.select(KEY, *[F.col(f"r.{c}").alias(c) for c in OUTCOME_COLUMNS[1:]])


def first_label(outcomes: DataFrame) -> DataFrame:
    """Customer and the label of their first outcome row in file order."""
    order = F.struct("source_file", "line_no")
    return (outcomes.filter(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.min_by(LABEL, order).alias(LABEL)))


def latest_outcome(outcomes: DataFrame) -> DataFrame:
    """Current outcome per customer: the latest recorded non-null label wins.

    Ties on ``recorded_at`` go to the greatest (source_file, line_no).  The
    result does not depend on the order or batching of the rows."""
    valid = outcomes.filter(F.col(LABEL).isNotNull() & F.col(KEY).isNotNull())
    order = F.struct("recorded_at", "source_file", "line_no")
    row = F.struct(LABEL, "recorded_at")
    picked = valid.groupBy(KEY).agg(F.max_by(row, order).alias("r"))
    return picked.select(KEY, F.col(f"r.{LABEL}").alias(LABEL), F.col("r.recorded_at").alias("recorded_at"))


def null_label_rows(outcomes: DataFrame) -> DataFrame:
    """Outcome rows without a label, which corrections must never apply."""
    return outcomes.filter(F.col(LABEL).isNull())


def outcome_conflicts(outcomes: DataFrame) -> DataFrame:
    """Customers with both a default and a non-default recorded."""
    lab = F.col(LABEL)
    latest_order = F.when(lab.isNotNull(), F.struct("recorded_at", "source_file", "line_no"))
    agg = outcomes.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lab == 0).alias("zeros"),
        F.count_if(lab == 1).alias("ones"),
        F.max_by(lab, latest_order).alias("latest_label"),
    )
    return agg.filter((F.col("zeros") > 0) & (F.col("ones") > 0))


def label_coverage(txns: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Counts of customers with both tables, only transactions or only outcomes.

    Written as a union and one grouping instead of a full outer join: both
    inputs are reduced to distinct keys by partial aggregation before the
    single shuffle."""
    t = txns.filter(F.col(KEY).isNotNull()).select(KEY, F.lit(1).alias("in_t"), F.lit(0).alias("in_o"))
    o = outcomes.filter(F.col(KEY).isNotNull()).select(KEY, F.lit(0).alias("in_t"), F.lit(1).alias("in_o"))
    per_key = t.unionByName(o).groupBy(KEY).agg(F.max("in_t").alias("in_t"), F.max("in_o").alias("in_o"))
    counts = per_key.agg(
        F.count_if((F.col("in_t") == 1) & (F.col("in_o") == 1)).alias("both"),
        F.count_if((F.col("in_t") == 1) & (F.col("in_o") == 0)).alias("transactions_only"),
        F.count_if((F.col("in_t") == 0) & (F.col("in_o") == 1)).alias("outcomes_only"),
    )
    return counts.select(F.explode(F.array(
        *[F.struct(F.lit(c).alias("category"), F.col(c).cast("bigint").alias("customers"))
          for c in ("both", "transactions_only", "outcomes_only")])).alias("r")).select("r.*")


def label_window_check(txns: DataFrame, outcomes: DataFrame, window_days: int = 90) -> DataFrame:
    """Days from each labelled customer's last known transaction to the recording of the outcome.

    Only transactions received before the recording were known then.  The join
    sorts both sides, so a customer with many transactions is split at run time,
    and the latest time is taken per task before the rows meet."""
    first = first_outcome(outcomes).filter(F.col(LABEL).isNotNull()).select(KEY, "recorded_at")
    known = (txns.select(KEY, "txn_timestamp", "received_at").join(first.hint("merge"), KEY)
             .filter(F.col("received_at") < F.col("recorded_at"))
             .groupBy(KEY).agg(F.max("txn_timestamp").alias("last_txn_at")))
    days = F.expr("timestampdiff(MICROSECOND, last_txn_at, recorded_at)") / F.lit(86400e6)
    return first.join(known, KEY, "left").select(
        KEY, "recorded_at", "last_txn_at", days.alias("gap_days"), (days >= window_days).alias("full_window"))


# DuckDB statements of the results above, over views ``bank_txns`` and ``loan_outcomes``.
LABEL_DEDUPE_FIRST_SQL = """
SELECT customer_id, defaulted_within_90d, recorded_at, source_file, line_no
FROM loan_outcomes WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_no) = 1
"""

OUTCOMES_UPSERT_LATEST_SQL = """
SELECT customer_id, defaulted_within_90d, recorded_at
FROM loan_outcomes WHERE defaulted_within_90d IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY recorded_at DESC, source_file DESC, line_no DESC) = 1
"""

OUTCOME_CONFLICTS_SQL = """
WITH g AS (
  SELECT customer_id, count(*) AS rows,
         count(*) FILTER (WHERE defaulted_within_90d = 0) AS zeros,
         count(*) FILTER (WHERE defaulted_within_90d = 1) AS ones
  FROM loan_outcomes GROUP BY customer_id),
l AS (
  SELECT customer_id, defaulted_within_90d AS latest_label FROM loan_outcomes
  WHERE defaulted_within_90d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY recorded_at DESC, source_file DESC, line_no DESC) = 1)
SELECT g.customer_id, rows, zeros, ones, latest_label
FROM g LEFT JOIN l ON g.customer_id IS NOT DISTINCT FROM l.customer_id
WHERE zeros > 0 AND ones > 0
"""

LABEL_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT customer_id FROM bank_txns WHERE customer_id IS NOT NULL),
     o AS (SELECT DISTINCT customer_id FROM loan_outcomes WHERE customer_id IS NOT NULL),
     j AS (SELECT t.customer_id AS tc, o.customer_id AS oc FROM t FULL OUTER JOIN o ON t.customer_id = o.customer_id)
SELECT 'both' AS category, count(*) FILTER (WHERE tc IS NOT NULL AND oc IS NOT NULL) AS customers FROM j
UNION ALL SELECT 'transactions_only', count(*) FILTER (WHERE tc IS NOT NULL AND oc IS NULL) FROM j
UNION ALL SELECT 'outcomes_only', count(*) FILTER (WHERE tc IS NULL AND oc IS NOT NULL) FROM j
"""

LABEL_WINDOW_CHECK_SQL = """
WITH l AS (SELECT customer_id, recorded_at FROM (""" + LABEL_DEDUPE_FIRST_SQL + """) WHERE defaulted_within_90d IS NOT NULL),
     t AS (SELECT l.customer_id, max(txn_timestamp) AS last_txn_at
           FROM l JOIN bank_txns b ON b.customer_id = l.customer_id AND b.received_at < l.recorded_at GROUP BY 1)
SELECT l.customer_id, recorded_at, last_txn_at, date_diff('microsecond', last_txn_at, recorded_at) / 86400e6 AS gap_days,
       last_txn_at + INTERVAL 90 DAY <= recorded_at AS full_window
FROM l LEFT JOIN t ON t.customer_id = l.customer_id
"""
