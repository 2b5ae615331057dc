"""Scoring jobs: requests and customers in, predictions and rejects out.

Each job refuses to start unless the coefficient table holds exactly one
complete active model.  Validation and scoring are narrow projections over the
input, so requests are scored where they are read, without a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ledgerlens.operators import features, scoring
from ledgerlens.schemas import MODEL_INPUTS, NUMERIC_INPUTS
from ledgerlens.sources import csv_files, sinks

KEYED_PREDICTION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("customer_id", T.StringType()),
    T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.IntegerType())])
PLAIN_PREDICTION_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.IntegerType())])
CUSTOMER_PREDICTION_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.IntegerType())])


CHECKED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("variant", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("customer_id", T.StringType()),
    *[T.StructField(n, T.DoubleType() if n in NUMERIC_INPUTS else T.IntegerType()) for n in MODEL_INPUTS],
    T.StructField("valid", T.BooleanType())])


def _write_split_by_validity(df: DataFrame, path: str) -> None:
    """One pass over the requests, stored by validity.

    Splitting by writing a partition column rather than filtering keeps the
    optimiser from copying the validation expressions into a filter."""
    df.write.mode("overwrite").partitionBy("valid").parquet(path)


def score_requests(requests: DataFrame, weights: dict, variant: str) -> DataFrame:
    """Every request of one variant, validated and (when valid) scored, with ``valid`` last."""
    checked = scoring.validate_requests(scoring.spread_for_parsing(requests.filter(F.col("variant") == variant)))
    if variant == "keyed":
        scored = scoring.score_keyed(checked, weights, keep=("request_id", "customer_id", "reason", "valid"))
    else:
        scored = scoring.score_plain(checked, weights, keep=("request_id", "reason", "valid"))
    return scored.select(*[c for c in scored.columns if c != "valid"], "valid")


def run_request_scoring(spark: SparkSession, requests: DataFrame, coefficients: DataFrame,
                        variant: str, out_dir: str) -> DataFrame:
    """Scores one variant and writes predictions (JSON lines) and rejects.

    Returns the predictions as written."""
    weights = scoring.active_model(coefficients)
    scored = score_requests(requests, weights, variant)
    _write_split_by_validity(scored, f"{out_dir}/checked")
    schema = KEYED_PREDICTION_SCHEMA if variant == "keyed" else PLAIN_PREDICTION_SCHEMA
    staged_schema = T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType()),
                                                        T.StructField("valid", T.BooleanType())])
    staged = spark.read.schema(staged_schema).parquet(f"{out_dir}/checked")
    sinks.write_jsonl(staged.filter(F.col("valid")).select(*schema.fieldNames()), f"{out_dir}/predictions")
    sinks.write_parquet(staged.filter(~F.col("valid")).select("request_id", "reason"), f"{out_dir}/rejects")
    return spark.read.schema(schema).json(f"{out_dir}/predictions")


def run_request_validation(spark: SparkSession, requests: DataFrame, out_dir: str) -> DataFrame:
    """Validates every request; valid rows and rejects are stored apart (``valid=true`` and
    ``valid=false``) and every row is returned."""
    checked = scoring.validate_requests(scoring.spread_for_parsing(requests))
    _write_split_by_validity(checked.select(*[c for c in checked.columns if c != "valid"], "valid"), out_dir)
    return spark.read.schema(CHECKED_SCHEMA).parquet(out_dir).select(*checked.columns)


RECORD_PREDICTION_SCHEMA = T.StructType([
    T.StructField("variant", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.IntegerType())])


def run_record_file_scoring(spark: SparkSession, keyed_files: str, plain_files: str, coefficients: DataFrame,
                            out_dir: str) -> DataFrame:
    """Scores files of feature records, one JSON object per line, under the rules of their variant.

    Both arguments are paths or globs.  Writes the predictions as JSON lines and
    the rejected lines with file, line and reason; returns the predictions as
    written.  Keyed probabilities have four decimals, plain ones are unrounded."""
    weights = scoring.active_model(coefficients)
    records = csv_files.read_json_lines(spark, keyed_files, "keyed").unionByName(
        csv_files.read_json_lines(spark, plain_files, "plain"))
    checked = scoring.validate_requests(scoring.spread_for_parsing(records), keep=("file_name", "line_no"))
    scored = scoring.score_both_rules(checked, weights, keep=("customer_id", "file_name", "line_no", "reason", "valid"))
    _write_split_by_validity(scored, f"{out_dir}/checked")
    stored = spark.read.schema(scored.schema).parquet(f"{out_dir}/checked")
    rounded = F.when(F.col("variant") == "keyed", scoring.round4_half_even(F.col("probability"))).otherwise(F.col("probability"))
    sinks.write_parquet(stored.filter("NOT valid").select("file_name", "line_no", "reason"), f"{out_dir}/rejects")
    sinks.write_jsonl(stored.filter("valid").withColumn("probability", rounded).select(*RECORD_PREDICTION_SCHEMA.fieldNames()),
                      f"{out_dir}/predictions")
    return spark.read.schema(RECORD_PREDICTION_SCHEMA).json(f"{out_dir}/predictions")


def customer_scores(txns: DataFrame, weights: dict) -> tuple:
    """(predictions, rejects) for every customer's baseline model inputs.

    Customers without any amount have no mean and are rejected."""
    inputs = features.model_inputs(txns)
    ok = F.col("avg_amount").isNotNull()
    preds = scoring.score_keyed(inputs.filter(ok), weights, keep=("customer_id",))
    rejects = inputs.filter(~ok).select("customer_id", F.lit("missing:avg_amount").alias("reason"))
    return preds, rejects


def run_customer_scoring(spark: SparkSession, txns: DataFrame, coefficients: DataFrame, out_dir: str) -> DataFrame:
    """Scores all customers; writes predictions (JSON lines) and rejects."""
    weights = scoring.active_model(coefficients)
    preds, rejects = customer_scores(txns, weights)
    sinks.write_jsonl(preds, f"{out_dir}/predictions")
    sinks.write_parquet(rejects, f"{out_dir}/rejects")
    return spark.read.schema(CUSTOMER_PREDICTION_SCHEMA).json(f"{out_dir}/predictions")


def unrounded_customer_scores(txns: DataFrame, weights: dict) -> DataFrame:
    """Accepted customers with their inputs, linear score z, unrounded probability and class (z > 0)."""
    inputs = features.model_inputs(txns).filter(F.col("avg_amount").isNotNull())
    z = scoring.linear_score(weights)
    return (inputs.withColumn("z", z)
            .withColumn("p", scoring.probability(F.col("z")))
            .withColumn("prediction", (F.col("z") > 0).cast("int")))


def score_monitoring(requests: DataFrame, weights: dict) -> DataFrame:
    """Per day of arrival and variant: requests, valid, rejected, mean probability, positive share."""
    checked = scoring.validate_requests(scoring.spread_for_parsing(requests), keep=("received_at",))
    scored = scoring.score_both_rules(checked.withColumn("day", F.to_date("received_at")), weights,
                                      keep=("day", "valid"))
    return scored.groupBy("day", "variant").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.avg(F.when(F.col("valid"), F.col("probability"))).alias("mean_probability"),
        F.avg(F.when(F.col("valid"), F.col("prediction").cast("double"))).alias("positive_share"))


def _long_inputs(df: DataFrame, source: str) -> DataFrame:
    """One row per (row, model input) with the input's value as a double."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"))
                                for n in MODEL_INPUTS]))
    return df.select(F.lit(source).alias("source"), pairs.alias("p")).select("source", "p.feature", "p.value")


def feature_drift(txns: DataFrame, requests: DataFrame) -> DataFrame:
    """Mean and deviation of each model input in customers' features and in valid requests.

    Both inputs are unpivoted to (source, feature, value) and reduced in one
    grouping by feature with partial aggregation, so only nine groups shuffle."""
    ref = features.model_inputs(txns).filter(F.col("avg_amount").isNotNull()).withColumn("valid", F.lit(True))
    req = scoring.validate_requests(scoring.spread_for_parsing(requests))
    long = _long_inputs(ref, "ref").unionByName(_long_inputs(req, "req"))
    # Invalid requests have null inputs, which the aggregates skip.
    v_ref = F.when(F.col("source") == "ref", F.col("value"))
    v_req = F.when(F.col("source") == "req", F.col("value"))
    out = long.groupBy("feature").agg(
        F.avg(v_ref).alias("ref_mean"), F.stddev_samp(v_ref).alias("ref_std"),
        F.avg(v_req).alias("req_mean"), F.stddev_samp(v_req).alias("req_std"))
    return out.withColumn("shift", F.when(F.col("ref_std") != 0,
                                          (F.col("req_mean") - F.col("ref_mean")) / F.col("ref_std")))


def score_reasons(txns: DataFrame, weights: dict) -> DataFrame:
    """For every scored customer the nine inputs by what they add to the score, compared with the average customer.

    contribution is weight x (value - mean over all scored customers); rank 1
    raises the score most, and ties rank in the order of the inputs.  Each
    customer's nine values are ranked inside their own row."""
    inputs = features.model_inputs(txns).filter(F.col("avg_amount").isNotNull())
    means = inputs.agg(*[F.avg(F.col(n).cast("double")).alias(n) for n in MODEL_INPUTS]).first()
    by_size = F.array_sort(F.array(*[
        F.struct((F.lit(float(-weights[n])) * (F.col(n).cast("double") - F.lit(means[n]))).alias("less"), F.lit(i).alias("i"),
                 F.lit(n).alias("term"), F.col(n).cast("double").alias("value")) for i, n in enumerate(MODEL_INPUTS)]))
    return inputs.select("customer_id", F.posexplode(by_size).alias("place", "r")).select(
        "customer_id", "r.term", "r.value", (-F.col("r.less")).alias("contribution"), (F.col("place") + 1).alias("rank"))


# DuckDB statements of the customer scoring, monitoring and drift results.
SQL_CUSTOMER_INPUTS = f"""
SELECT n.customer_id, num_transactions AS txn_count, total_debit, total_credit, avg_transaction_amount AS avg_amount,
       kw_rent, kw_netflix, kw_tesco, kw_payroll, kw_bonus
FROM ({features.CUSTOMER_NUMERIC_FEATURES_SQL}) n JOIN ({features.CUSTOMER_WORD_FLAGS_SQL}) w USING (customer_id)
WHERE avg_transaction_amount IS NOT NULL
"""

SCORE_ALL_CUSTOMERS_SQL = f"""
WITH z AS (SELECT customer_id, {scoring.SQL_LINEAR_SCORE} AS z FROM ({SQL_CUSTOMER_INPUTS}))
SELECT customer_id, round_even((1.0 / (1.0 + exp(-z))) * 10000.0, 0) / 10000.0 AS probability,
       CAST(z > 0 AS INTEGER) AS prediction
FROM z
"""

DEFAULT_SCORE_REASONS_SQL = f"""
WITH i AS ({SQL_CUSTOMER_INPUTS}),
     c AS ({" UNION ALL ".join(
         f"SELECT customer_id, '{n}' AS term, CAST({n} AS DOUBLE) AS value, {scoring.sql_weight(n)} * ({n} - (SELECT avg({n}) FROM i)) "
         f"AS contribution, {k} AS k FROM i" for k, n in enumerate(MODEL_INPUTS))})
SELECT customer_id, term, value, contribution,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY contribution DESC, k) AS INTEGER) AS rank
FROM c
"""

SCORE_MONITORING_DAILY_SQL = f"""
WITH v AS (SELECT *, {scoring.SQL_LINEAR_SCORE} AS z FROM (
           SELECT v.*, r.received_at FROM ({scoring.VALIDATE_SCORE_REQUESTS_SQL}) v
           JOIN score_requests r USING (request_id))),
     s AS (SELECT CAST(received_at AS DATE) AS day, variant, valid, 1.0 / (1.0 + exp(-z)) AS p,
                  CASE WHEN variant = 'keyed' THEN CAST(z > 0 AS INTEGER)
                       ELSE CAST(1.0 / (1.0 + exp(-z)) >= 0.5 AS INTEGER) END AS prediction FROM v)
SELECT day, variant, count(*) AS requests, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS rejected,
       avg(p) FILTER (WHERE valid) AS mean_probability,
       avg(CAST(prediction AS DOUBLE)) FILTER (WHERE valid) AS positive_share
FROM s GROUP BY 1, 2
"""

FEATURE_DRIFT_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS feature, r.m AS ref_mean, r.s AS ref_std, q.m AS req_mean, q.s AS req_std,
       CASE WHEN r.s <> 0 THEN (q.m - r.m) / r.s END AS shift
FROM (SELECT avg(CAST({n} AS DOUBLE)) AS m, stddev_samp(CAST({n} AS DOUBLE)) AS s FROM ({SQL_CUSTOMER_INPUTS})) r,
     (SELECT avg(CAST({n} AS DOUBLE)) AS m, stddev_samp(CAST({n} AS DOUBLE)) AS s
      FROM ({scoring.VALIDATE_SCORE_REQUESTS_SQL}) WHERE valid) q"""
    for n in MODEL_INPUTS)

SQL_LABELLED_SCORES = f"""
SELECT i.customer_id, {scoring.SQL_LINEAR_SCORE} AS z, 1.0 / (1.0 + exp(-({scoring.SQL_LINEAR_SCORE}))) AS p,
       CAST(({scoring.SQL_LINEAR_SCORE}) > 0 AS INTEGER) AS prediction, l.defaulted_within_90d AS label
FROM ({SQL_CUSTOMER_INPUTS}) i
JOIN (SELECT customer_id, defaulted_within_90d FROM loan_outcomes WHERE customer_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_file, line_no) = 1) l
  ON l.customer_id = i.customer_id
WHERE l.defaulted_within_90d IS NOT NULL
"""

MODEL_EVALUATION_SQL = f"""
WITH s AS ({SQL_LABELLED_SCORES}),
     h AS (SELECT p, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY p),
     c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h),
     a AS (SELECT sum(pos * (below + 0.5 * neg)) AS num FROM c)
SELECT count(*) AS customers, CAST(sum(label) AS BIGINT) AS positives,
       CASE WHEN sum(label) > 0 AND count(*) > sum(label)
            THEN (SELECT num FROM a) / (CAST(sum(label) AS DOUBLE) * CAST(count(*) - sum(label) AS DOUBLE)) END AS auc,
       avg(greatest(z, 0) - label * z + ln(1 + exp(-abs(z)))) AS log_loss,
       avg(CAST(prediction = label AS DOUBLE)) AS accuracy
FROM s
"""

SCORE_CALIBRATION_DECILES_SQL = f"""
WITH s AS ({SQL_LABELLED_SCORES}),
     r AS (SELECT *, row_number() OVER (ORDER BY p, customer_id) - 1 AS rk, count(*) OVER () AS n FROM s)
SELECT CAST(floor(rk * 10 / n) + 1 AS INTEGER) AS decile, count(*) AS customers, avg(p) AS mean_probability,
       avg(CAST(label AS DOUBLE)) AS default_rate, min(p) AS min_probability, max(p) AS max_probability
FROM r GROUP BY 1
"""


def request_feature_consistency(txns: DataFrame, checked: DataFrame, rel_tol: float = 0.01) -> DataFrame:
    """Valid keyed requests next to the same customer's transaction-derived inputs.

    ``checked`` holds validated requests as stored by ``run_request_validation``
    (validation expressions are large, so they are evaluated once and stored
    rather than repeated inside every comparison).

    Clients send their own model inputs; this shows where they disagree with
    the bank's view of the customer.  Per request: whether the customer has
    transactions, the supplied and derived values of the four numbers, how
    many of the five flags differ, and ``consistent`` when every number is
    within ``rel_tol`` (relative, or absolute below 1) and no flag differs.
    One row per customer on the derived side; adaptive execution splits a
    customer with many requests across tasks."""
    supplied = checked.filter(F.col("valid") & (F.col("variant") == "keyed")).select(
        "request_id", "customer_id", *MODEL_INPUTS)
    derived = features.model_inputs(txns).select(
        "customer_id", F.lit(True).alias("_known"), *[F.col(n).alias(f"_{n}") for n in MODEL_INPUTS])
    valid = supplied.join(derived, "customer_id", "left")

    def near(n):
        a, b = F.col(n), F.col(f"_{n}")
        return F.coalesce(F.abs(a - b) <= F.greatest(F.lit(1.0), F.abs(b)) * F.lit(rel_tol), F.lit(False))

    flag_diffs = sum((F.col(n) != F.col(f"_{n}")).cast("int") for n in MODEL_INPUTS[4:])
    return valid.select(
        "request_id", "customer_id", F.coalesce(F.col("_known"), F.lit(False)).alias("has_transactions"),
        *[c for n in MODEL_INPUTS[:4]
          for c in (F.col(n).alias(f"supplied_{n}"), F.col(f"_{n}").cast("double").alias(f"derived_{n}"))],
        F.coalesce(flag_diffs, F.lit(5)).alias("flags_differ"),
        (near("txn_count") & near("total_debit") & near("total_credit") & near("avg_amount")
         & (F.coalesce(flag_diffs, F.lit(5)) == 0)).alias("consistent"))


REQUEST_FEATURE_CONSISTENCY_SQL = f"""
WITH s AS (SELECT * FROM ({scoring.VALIDATE_SCORE_REQUESTS_SQL}) WHERE variant = 'keyed' AND valid),
     d AS (SELECT n.customer_id, num_transactions AS txn_count, total_debit, total_credit,
                  avg_transaction_amount AS avg_amount, kw_rent, kw_netflix, kw_tesco, kw_payroll, kw_bonus
           FROM ({features.CUSTOMER_NUMERIC_FEATURES_SQL}) n JOIN ({features.CUSTOMER_WORD_FLAGS_SQL}) w USING (customer_id)),
     j AS (SELECT s.request_id, s.customer_id, d.customer_id IS NOT NULL AS has_transactions,
                  s.txn_count AS st, d.txn_count AS dt, s.total_debit AS sd, d.total_debit AS dd,
                  s.total_credit AS sc, d.total_credit AS dc, s.avg_amount AS sa, d.avg_amount AS da,
                  coalesce(CAST(s.kw_rent <> d.kw_rent AS INTEGER) + CAST(s.kw_netflix <> d.kw_netflix AS INTEGER)
                           + CAST(s.kw_tesco <> d.kw_tesco AS INTEGER) + CAST(s.kw_payroll <> d.kw_payroll AS INTEGER)
                           + CAST(s.kw_bonus <> d.kw_bonus AS INTEGER), 5) AS flags_differ
           FROM s LEFT JOIN d ON s.customer_id = d.customer_id)
SELECT request_id, customer_id, has_transactions,
       st AS supplied_txn_count, CAST(dt AS DOUBLE) AS derived_txn_count, sd AS supplied_total_debit,
       dd AS derived_total_debit, sc AS supplied_total_credit, dc AS derived_total_credit,
       sa AS supplied_avg_amount, da AS derived_avg_amount, flags_differ,
       coalesce(abs(st - dt) <= greatest(1.0, abs(dt)) * 0.01, false)
       AND coalesce(abs(sd - dd) <= greatest(1.0, abs(dd)) * 0.01, false)
       AND coalesce(abs(sc - dc) <= greatest(1.0, abs(dc)) * 0.01, false)
       AND coalesce(abs(sa - da) <= greatest(1.0, abs(da)) * 0.01, false)
       AND flags_differ = 0 AS consistent
FROM j
"""
