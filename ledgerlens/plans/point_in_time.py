"""Training examples and score checks that respect what was known when.

A training set without hindsight gives each customer the features of the
transactions that had arrived 90 days before the outcome was recorded.  The
accuracy of served scores compares each request with the outcome recorded next.
Scores from history use what was known of a customer when the request came in.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.functions import amounts, text
from ledgerlens.operators import asof, features, labels, scoring
from ledgerlens.schemas import EXTENDED_FLAGS, FLAG_INPUTS, LABEL, MODEL_INPUTS, NUMERIC_FEATURES
from ledgerlens.sources import sinks

OUTCOME_WINDOW_DAYS = 90


def point_in_time_training_set(txns: DataFrame, outcomes: DataFrame, days: int = OUTCOME_WINDOW_DAYS) -> DataFrame:
    """Features per customer from the transactions received before the cutoff, with the outcome.

    A customer's outcome is the first in file order, and the cutoff lies
    ``days`` days before its recording.  Customers without a transaction before
    their cutoff are left out.  Rows received later cannot change a row here."""
    ends = labels.first_outcome(outcomes).select(
        "customer_id", (F.col("recorded_at") - F.make_dt_interval(F.lit(days))).alias("cutoff"), LABEL)
    rows = features.prepared(txns, keep=("received_at",))
    amount = F.col("_amount")
    sums = {
        "_rows": F.lit(1), "num_transactions": F.col("transaction_id").isNotNull().cast("int"),
        "_n_amounts": amount.isNotNull().cast("int"), "_sum": amount, "_squares": amount * amount,
        "_debit": F.when(amount < 0, amount), "_credit": F.when(amount > 0, amount),
        **{name: found.cast("int") for name, found in features.extended_flag_conditions().items()}}
    known = asof.totals_before(ends, rows, "cutoff", "received_at", sums).filter("_rows > 0")
    n, total = F.col("_n_amounts"), F.col("_sum")
    spread = F.greatest(F.col("_squares") - total * total / n, F.lit(0.0))
    return known.withColumn("_std", F.when(n > 1, F.sqrt(spread / (n - 1)))).select(
        "customer_id", "cutoff", *features.numeric_feature_columns(),
        *[(F.col(f) > 0).cast("int").alias(f) for f in EXTENDED_FLAGS], LABEL)


def run_point_in_time_training_set(spark: SparkSession, txns: DataFrame, outcomes: DataFrame, out_dir: str) -> DataFrame:
    """Writes the set as headered CSV sorted by customer and returns it."""
    return sinks.write_csv_and_parquet(point_in_time_training_set(txns, outcomes), f"{out_dir}/training_set",
                                       sort_by=["customer_id"])


def served_score_accuracy(checked: DataFrame, outcomes: DataFrame, weights: dict) -> DataFrame:
    """Per day of arrival: valid keyed requests, those with a later outcome, and how right their scores were.

    ``checked`` holds validated requests with their ``received_at``.  The outcome
    of a request is the first non-null one of its customer recorded after the
    request; corrections after that one are ignored."""
    z = scoring.linear_score(weights)
    served = checked.filter("valid AND variant = 'keyed'").select(
        "customer_id", "received_at", scoring.probability(z).alias("p"), (z > 0).cast("int").alias("prediction"))
    known = outcomes.filter(F.col(LABEL).isNotNull())
    # A valid keyed request always has a customer id, and every request a time.
    matched = asof.next_after(served, known, "received_at", "recorded_at", F.col(LABEL), ("source_file", "line_no"), LABEL)
    has = F.col(LABEL).isNotNull()
    return matched.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("scored"), F.count(LABEL).alias("matched"),
        F.avg(F.when(has, F.col("p"))).alias("mean_probability"), F.avg(F.col(LABEL).cast("double")).alias("default_rate"),
        F.avg(F.when(has, (F.col("prediction") == F.col(LABEL)).cast("double"))).alias("accuracy"))


def run_served_score_accuracy(spark: SparkSession, requests: DataFrame, outcomes: DataFrame, coefficients: DataFrame,
                              out_dir: str) -> DataFrame:
    """Validates and stores the keyed requests, then compares their scores with the outcomes."""
    weights = scoring.active_model(coefficients)
    keyed = scoring.validate_requests(scoring.spread_for_parsing(requests.filter("variant = 'keyed'")), keep=("received_at",))
    sinks.write_parquet(keyed, f"{out_dir}/checked")
    return served_score_accuracy(spark.read.schema(keyed.schema).parquet(f"{out_dir}/checked"), outcomes, weights)


def inputs_at_request(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """Each request with the nine model inputs over the customer's transactions received before it.

    Without earlier transactions the inputs are 0 and the mean amount is null."""
    rows = features.prepared_baseline(txns, keep=("received_at",))
    amount = F.col("_amount")
    sums = {"txn_count": F.col("transaction_id").isNotNull().cast("int"), "_n_amounts": amount.isNotNull().cast("int"), "_sum": amount,
            "total_debit": F.when(amount < 0, amount), "total_credit": F.when(amount > 0, amount),
            **{name: found.cast("int") for name, found in features.baseline_flag_conditions(F.col("_spaced")).items()}}
    known = asof.totals_before(requests, rows, "received_at", "received_at", sums)
    inputs = {"txn_count": F.col("txn_count").cast("bigint"), "avg_amount": amounts.mean_amount(F.col("_sum"), F.col("_n_amounts")),
              **{f: (F.col(f) > 0).cast("int") for f in FLAG_INPUTS}}
    return known.select(*requests.columns, *[inputs.get(n, F.col(n).cast("double")).alias(n) for n in MODEL_INPUTS])


def run_scoring_from_history(spark: SparkSession, requests: DataFrame, txns: DataFrame, coefficients: DataFrame,
                             out_dir: str) -> DataFrame:
    """Scores valid keyed requests from the customer's own transactions at that moment; writes JSON lines.

    Of the body only the customer id is used.  Returns the predictions as written."""
    weights = scoring.active_model(coefficients)
    keyed = scoring.validate_requests(scoring.spread_for_parsing(requests.filter("variant = 'keyed'")), keep=("received_at",))
    sinks.write_parquet(keyed.select("request_id", "customer_id", "received_at", "valid"), f"{out_dir}/checked")
    valid = spark.read.parquet(f"{out_dir}/checked").filter("valid").drop("valid")
    z = scoring.linear_score(weights)
    scored = inputs_at_request(valid, txns).drop("received_at").withColumn("_z", z).select(
        "request_id", "customer_id", *MODEL_INPUTS, scoring.round4_half_even(scoring.probability(F.col("_z"))).alias("probability"),
        (F.col("_z") > 0).cast("int").alias("prediction"))
    sinks.write_jsonl(scored, f"{out_dir}/predictions")
    return spark.read.schema(scored.schema).json(f"{out_dir}/predictions")


# DuckDB statements of the results, over views named after the tables.
POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH o AS (SELECT customer_id, recorded_at - INTERVAL {OUTCOME_WINDOW_DAYS} DAY AS cutoff, defaulted_within_90d FROM loan_outcomes
           WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_no) = 1),
     k AS (SELECT t.* FROM bank_txns t JOIN o ON t.customer_id = o.customer_id AND t.received_at < o.cutoff),
     n AS ({features.CUSTOMER_NUMERIC_FEATURES_SQL.replace("FROM bank_txns", "FROM k")}),
     f AS ({features.CUSTOMER_TEXT_FLAGS_SQL.replace("FROM bank_txns", "FROM k")})
SELECT customer_id, cutoff, {", ".join(NUMERIC_FEATURES + EXTENDED_FLAGS)}, defaulted_within_90d
FROM o JOIN n USING (customer_id) JOIN f USING (customer_id)
"""

SERVED_SCORE_ACCURACY_SQL = f"""
WITH v AS ({scoring.VALIDATE_SCORE_REQUESTS_SQL}),
     z AS (SELECT v.request_id, v.customer_id, r.received_at, {scoring.SQL_LINEAR_SCORE} AS z
           FROM v JOIN score_requests r USING (request_id) WHERE valid AND v.variant = 'keyed'),
     m AS (SELECT z.*, o.defaulted_within_90d AS label FROM z LEFT JOIN loan_outcomes o
             ON o.customer_id = z.customer_id AND o.recorded_at > z.received_at AND o.defaulted_within_90d IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY z.request_id ORDER BY o.recorded_at, o.source_file, o.line_no) = 1)
SELECT CAST(received_at AS DATE) AS day, count(*) AS scored, count(label) AS matched,
       avg(1.0 / (1.0 + exp(-z))) FILTER (WHERE label IS NOT NULL) AS mean_probability, avg(label) AS default_rate,
       avg(CAST(CAST(z > 0 AS INTEGER) = label AS DOUBLE)) AS accuracy
FROM m GROUP BY 1
"""

SCORE_REQUESTS_FROM_HISTORY_SQL = f"""
WITH v AS ({scoring.VALIDATE_SCORE_REQUESTS_SQL}),
     q AS (SELECT v.request_id, v.customer_id, r.received_at FROM v JOIN score_requests r USING (request_id) WHERE valid AND v.variant = 'keyed'),
     t AS (SELECT customer_id, transaction_id, received_at, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
                  ' ' || {text.SQL_TEXT_SPACED} || ' ' AS s FROM bank_txns),
     i AS (SELECT request_id, q.customer_id, count(transaction_id) AS txn_count, coalesce(sum(a) FILTER (WHERE a < 0), 0.0) AS total_debit,
                  coalesce(sum(a) FILTER (WHERE a > 0), 0.0) AS total_credit, avg(a) AS avg_amount,
                  {", ".join(f"coalesce(max(CAST(contains(s, ' {w} ') AS INTEGER)), 0) AS {n}" for n, w in text.BASELINE_KEYWORDS.items())}
           FROM q LEFT JOIN t ON t.customer_id = q.customer_id AND t.received_at < q.received_at GROUP BY 1, 2),
     z AS (SELECT *, {scoring.SQL_LINEAR_SCORE} AS z FROM i)
SELECT request_id, customer_id, {", ".join(MODEL_INPUTS)}, round_even((1.0 / (1.0 + exp(-z))) * 10000.0, 0) / 10000.0 AS probability,
       CAST(z > 0 AS INTEGER) AS prediction
FROM z
"""
