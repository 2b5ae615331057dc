"""Runnable jobs over a data folder.

Each function takes a SparkSession and the folder that holds the landing
tables (one Parquet dataset per table) and returns the job's result as a
DataFrame.  Jobs with side outputs (files, state, rejects) write them below a
folder under the session's checkpoint directory and return the main result.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens import schemas
from ledgerlens.operators import (activity, evaluation, features, labels, quality, regular_payments as payments,
                                  request_schema, scoring, words)
from ledgerlens.plans import (batch_run, cleansing, incremental, ingest, point_in_time, risk_alerts, scoring_jobs,
                               vocabulary_model)
from ledgerlens.session import job_folder
from ledgerlens.sources import sinks, tables


def _txns(spark, data_dir):
    return tables.transactions(spark, data_dir)


def _outs(spark, data_dir):
    return tables.outcomes(spark, data_dir)


# Training sets -------------------------------------------------------------

def extended_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-column training set: numeric features, substring flags and first outcome per customer in both tables.

    Checks both inputs first, writes the set as sorted CSV with its summaries, and returns it as written."""
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return batch_run.write_extended_training_set(spark, txns, outs, job_folder(spark, "extended_training_set"))


def baseline_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """12-column training set: totals, mean, joined text and whole-word flags, with every outcome row
    attached; written as headered CSV and returned as written."""
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return batch_run.run_baseline_batch(spark, txns, outs, job_folder(spark, "baseline_training_set"))


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features from the transactions known 90 days before each customer's outcome was recorded; written as CSV."""
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return point_in_time.run_point_in_time_training_set(spark, txns, outs, job_folder(spark, "point_in_time_training_set"))


# Features ------------------------------------------------------------------

def customer_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven numeric spending features per customer over all transactions."""
    return features.numeric_features(_txns(spark, data_dir))


def customer_text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five substring keyword flags per customer (letters-only text with deletion)."""
    return features.text_flags(_txns(spark, data_dir))


def customer_word_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined spaced descriptions and five whole-word keyword flags per customer."""
    return features.word_flags(_txns(spark, data_dir))


def keyword_flag_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and keywords where the substring and whole-word rules disagree."""
    return features.keyword_disagreement(_txns(spark, data_dir))


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction with both cleaned forms of its description."""
    return features.cleaned_descriptions(_txns(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null customer keys of the transactions."""
    return features.distinct_customers(_txns(spark, data_dir))


# Outcomes ------------------------------------------------------------------

def label_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome row per customer: the first in file order."""
    return labels.first_outcome(_outs(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with both tables, only transactions or only outcomes."""
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return labels.label_coverage(txns, outs)


def outcome_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with both a default and a non-default recorded."""
    return labels.outcome_conflicts(_outs(spark, data_dir))


def label_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled customer, the time from the last known transaction to the outcome's recording."""
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return labels.label_window_check(txns, outs)


# Quality -------------------------------------------------------------------

def _both(spark, data_dir):
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return [(schemas.TRANSACTIONS, txns), (schemas.OUTCOMES, outs)]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and non-null count of every column of both landing tables."""
    return quality.table_profile(_both(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of both landing tables that hold nulls, with their counts."""
    return quality.null_counts(_both(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows per landing table."""
    return quality.duplicate_rows(_both(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per business key: transaction id and outcome customer id."""
    (tn, txns), (on, outs) = _both(spark, data_dir)
    return quality.duplicate_keys([(tn, txns, "transaction_id"), (on, outs, "customer_id")])


def id_contiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, distinct count and missing count of the numbers inside ids."""
    (tn, txns), (on, outs) = _both(spark, data_dir)
    return quality.id_contiguity([
        (tn, txns, "transaction_id", "T"), (tn, txns, "customer_id", "CUST_"), (on, outs, "customer_id", "CUST_")])


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing transaction numbers between the smallest and largest."""
    return quality.id_gaps(_txns(spark, data_dir), "transaction_id", "T")


def amount_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of amounts."""
    return quality.amount_describe(_txns(spark, data_dir))


def credit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits above the credit mean plus three sample deviations."""
    return quality.credit_outliers(_txns(spark, data_dir))


def debit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debits below the debit mean minus three sample deviations."""
    return quality.debit_outliers(_txns(spark, data_dir))


def outlier_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five credit and debit outliers in file order."""
    return quality.outlier_preview(_txns(spark, data_dir))


def malformed_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or non-standard ids per table and column."""
    (tn, txns), (on, outs) = _both(spark, data_dir)
    return quality.malformed_ids([
        (tn, txns, "transaction_id", "T", 10), (tn, txns, "customer_id", "CUST_", 8),
        (on, outs, "customer_id", "CUST_", 8)])


def transactions_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quality findings on the transactions as rows with a status."""
    return quality.transactions_quality_report(_txns(spark, data_dir))


def outcomes_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All quality findings on the outcomes as rows with a status."""
    return quality.outcomes_quality_report(_outs(spark, data_dir))


# Activity over time ----------------------------------------------------------

def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, debit and credit totals and null amounts per customer and month."""
    return activity.monthly_spend(_txns(spark, data_dir))


def rolling_30d_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day features per customer for each day with activity."""
    return activity.rolling_30d(_txns(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and arrival delays per transaction day, to size lateness allowances."""
    return activity.late_arrivals(_txns(spark, data_dir))


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, replayed lines, null amounts, late rows and arrival range per export file."""
    return activity.source_file_audit(_txns(spark, data_dir))


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of amounts from a sketch, rank error at most 0.1%."""
    return activity.approx_amount_quartiles(_txns(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers from a HyperLogLog++ sketch."""
    return activity.approx_distinct_customers(_txns(spark, data_dir))


# Scoring -------------------------------------------------------------------

def active_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the single complete active model; fails otherwise."""
    return scoring.active_model_rows(tables.model_coefficients(spark, data_dir))


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with typed model inputs or a reject reason; valid rows and rejects stored apart."""
    requests = tables.score_requests(spark, data_dir)
    return scoring_jobs.run_request_validation(spark, requests, job_folder(spark, "validate_score_requests"))


def _score_variant(spark, data_dir, variant):
    requests, coefficients = tables.read_tables(spark, data_dir, schemas.SCORE_REQUESTS, schemas.MODEL_COEFFICIENTS)
    return scoring_jobs.run_request_scoring(spark, requests, coefficients, variant,
                                            job_folder(spark, f"score_requests_{variant}"))


def score_requests_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed requests scored with the active model; predictions and rejects written."""
    return _score_variant(spark, data_dir, "keyed")


def score_requests_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain requests scored with the active model; predictions and rejects written."""
    return _score_variant(spark, data_dir, "plain")


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's baseline inputs scored with the active model; rejects written."""
    txns, coefficients = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.MODEL_COEFFICIENTS)
    return scoring_jobs.run_customer_scoring(spark, txns, coefficients, job_folder(spark, "score_all_customers"))


def score_monitoring_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, rejects, mean probability and positive share per day and variant."""
    requests, coefficients = tables.read_tables(spark, data_dir, schemas.SCORE_REQUESTS, schemas.MODEL_COEFFICIENTS)
    return scoring_jobs.score_monitoring(requests, scoring.active_model(coefficients))


def served_score_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how the scores of keyed requests agree with the outcome recorded next for the customer."""
    requests, outs, coefficients = tables.read_tables(
        spark, data_dir, schemas.SCORE_REQUESTS, schemas.OUTCOMES, schemas.MODEL_COEFFICIENTS)
    return point_in_time.run_served_score_accuracy(spark, requests, outs, coefficients,
                                                   job_folder(spark, "served_score_accuracy"))


def score_requests_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed requests scored from the customer's transactions at that moment; predictions written."""
    requests, txns, coefficients = tables.read_tables(
        spark, data_dir, schemas.SCORE_REQUESTS, schemas.TRANSACTIONS, schemas.MODEL_COEFFICIENTS)
    return point_in_time.run_scoring_from_history(spark, requests, txns, coefficients,
                                                  job_folder(spark, "score_requests_from_history"))


def default_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raises and lowers every customer's default score, compared with the average customer."""
    txns, coefficients = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.MODEL_COEFFICIENTS)
    return scoring_jobs.score_reasons(txns, scoring.active_model(coefficients))


def request_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field name and value type that clients send, how often and since when."""
    return request_schema.request_schema_report(tables.score_requests(spark, data_dir))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model input's mean and deviation in requests against customers' features."""
    txns, requests = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.SCORE_REQUESTS)
    return scoring_jobs.feature_drift(txns, requests)


# Model quality -----------------------------------------------------------------

def _labelled_scores(spark, data_dir, job):
    """Scored, labelled customers, written once to the job folder because the
    evaluation reads them several times (one row per customer)."""
    txns, outs, coefficients = tables.read_tables(
        spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES, schemas.MODEL_COEFFICIENTS)
    scored = scoring_jobs.unrounded_customer_scores(txns, scoring.active_model(coefficients))
    first = labels.first_label(outs).filter(F.col(schemas.LABEL).isNotNull())
    examples = scored.join(first, "customer_id").withColumnRenamed(schemas.LABEL, "label")
    path = f"{job_folder(spark, job)}/labelled_scores"
    sinks.write_parquet(examples, path)
    return spark.read.parquet(path)


def model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, log-loss and accuracy of the active model on labelled customers."""
    return evaluation.evaluate(_labelled_scores(spark, data_dir, "model_evaluation"))


def score_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability against observed default rate in ten equal-count bands."""
    return evaluation.calibration_deciles(_labelled_scores(spark, data_dir, "score_calibration_deciles"))


def vocabulary_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled customer's default probability by the five keywords and by all words of their descriptions."""
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return vocabulary_model.compare_vocabulary(spark, txns, outs, job_folder(spark, "vocabulary_default_model"))


def default_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which new transactions turned a customer into a likely defaulter, one commit per arrival day."""
    txns, coefficients = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.MODEL_COEFFICIENTS)
    return risk_alerts.raise_alerts(spark, txns, coefficients, job_folder(spark, "default_risk_alerts"))


def regular_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer receives or pays month after month, and how much."""
    return payments.regular_payments(_txns(spark, data_dir))


def word_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per description word: customers with it, their default rate and the money spent."""
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return words.word_default_rates(txns, outs)


# Training-set summaries ----------------------------------------------------


# Uploads ---------------------------------------------------------------------

def csv_transactions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded transaction CSV lines parsed into a typed table; malformed lines quarantined."""
    return ingest.run_transaction_ingest(spark, tables.landing_lines(spark, data_dir),
                                         job_folder(spark, "csv_transactions_ingest"))


def csv_outcomes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded outcome CSV lines parsed into a typed table; malformed lines quarantined."""
    return ingest.run_outcome_ingest(spark, tables.landing_lines(spark, data_dir),
                                     job_folder(spark, "csv_outcomes_ingest"))


# Curated tables ----------------------------------------------------------------


def cleansed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with repaired ids and types, one per id; rows that belong nowhere are quarantined."""
    return cleansing.run_cleansing(spark, _txns(spark, data_dir), job_folder(spark, "cleansed_transactions"))


def incremental_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the per-customer state up to date with every arrival day in the folder, one day per commit."""
    return incremental.apply_arrival_days(spark, _txns(spark, data_dir),
                                          job_folder(spark, "incremental_customer_features"))


def extended_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks, training set CSV and distribution summaries as one job; rows per artifact."""
    txns, outs = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.OUTCOMES)
    return batch_run.run_extended_batch(spark, txns, outs, job_folder(spark, "extended_batch_run"))


def request_feature_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed scoring requests compared with the customer's transaction-derived inputs."""
    txns, requests = tables.read_tables(spark, data_dir, schemas.TRANSACTIONS, schemas.SCORE_REQUESTS)
    keyed = requests.filter(F.col("variant") == "keyed")
    checked = scoring_jobs.run_request_validation(spark, keyed, job_folder(spark, "request_feature_consistency"))
    return scoring_jobs.request_feature_consistency(txns, checked)


def customer_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features per customer as of the end of each arrival month with new rows."""
    return incremental.feature_history(_txns(spark, data_dir))
