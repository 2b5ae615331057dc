"""Column names, schemas and model terms shared by every job."""

from pyspark.sql import types as T

TRANSACTIONS = "bank_txns"
OUTCOMES = "loan_outcomes"
SCORE_REQUESTS = "score_requests"
MODEL_COEFFICIENTS = "model_coefficients"
LANDING_CSV_LINES = "landing_csv_lines"

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_timestamp", T.TimestampNTZType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("txn_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

OUTCOME_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("defaulted_within_90d", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

SCORE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("variant", T.StringType()),
    T.StructField("body", T.StringType()),
])

MODEL_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("trained_at", T.TimestampNTZType()),
])

LANDING_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    TRANSACTIONS: TRANSACTION_SCHEMA,
    OUTCOMES: OUTCOME_SCHEMA,
    SCORE_REQUESTS: SCORE_REQUEST_SCHEMA,
    MODEL_COEFFICIENTS: MODEL_SCHEMA,
    LANDING_CSV_LINES: LANDING_LINE_SCHEMA,
}

# Order of the rows of one file: the export file name, then the line in it.
FILE_ORDER = ("source_file", "line_no")

# The seven numeric spending features of the extended training set, in order.
NUMERIC_FEATURES = (
    "num_transactions", "avg_transaction_amount", "total_debit", "total_credit",
    "balance_change", "debit_credit_amount_ratio", "std_dev_amount",
)

# The five substring keyword flags of the extended training set, in order.
EXTENDED_FLAGS = ("has_rent", "has_payroll", "has_netflix", "has_tesco", "has_bonus")

# The nine model inputs, in the order the scoring model expects them.
MODEL_INPUTS = (
    "txn_count", "total_debit", "total_credit", "avg_amount",
    "kw_rent", "kw_netflix", "kw_tesco", "kw_payroll", "kw_bonus",
)
NUMERIC_INPUTS = MODEL_INPUTS[:4]
FLAG_INPUTS = MODEL_INPUTS[4:]
MODEL_TERMS = ("intercept",) + MODEL_INPUTS

LABEL = "defaulted_within_90d"
