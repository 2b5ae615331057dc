"""Parsing raw uploaded CSV files held as one row per line.

Uploads land as (file_name, line_no, line).  Parsing stays in Spark
expressions: a final carriage return is dropped, a byte-order mark is dropped
from line 1 (the header), blank lines are skipped, and the fields are the
matches of one pattern - a double-quoted field with doubled quotes inside, or
a run of characters other than commas.  Lines with the wrong number of fields
are quarantined; values that do not parse become null and are counted.
"""

from pyspark.sql import Column, DataFrame, functions as F

# Tokens that mean a missing value in the uploads.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

# A comma and the field after it; the possessive runs keep long fields off the regex stack.
FIELD_PATTERN = r',((?:"[^"]*+(?:""[^"]*+)*+"|[^,"]++|")*+)'
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

TRANSACTION_FIELDS = ("transaction_id", "customer_id", "txn_timestamp", "amount", "txn_type", "description")
OUTCOME_FIELDS = ("customer_id", "defaulted_within_90d")


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without a final carriage return, and without a leading BOM on line 1."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^﻿", "")).otherwise(no_cr)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line as an array of raw (still quoted) strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes made single."""
    quoted = field.rlike(r'^"[^"]*+(?:""[^"]*+)*+"\z')
    return F.when(quoted, F.regexp_replace(
        F.substring(field, F.lit(2), F.length(field) - F.lit(2)), '""', '"')).otherwise(field)


def null_token(value: Column) -> Column:
    """Null when the value is one of the missing-value tokens."""
    return F.when(~value.isin(*NULL_TOKENS), value)


def parse_decimal(value: Column) -> Column:
    return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))


def parse_integer(value: Column) -> Column:
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("int"))


def parse_timestamp(value: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd HH:mm:ss' when the date and time exist."""
    part = lambda i: F.regexp_extract(value, TIMESTAMP_PATTERN, i).try_cast("int")
    ok = value.rlike(TIMESTAMP_PATTERN)
    return F.when(ok, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                                part(6).cast("decimal(8,6)")))


def split_lines(lines: DataFrame, file_prefix: str) -> DataFrame:
    """Data lines of the files starting with ``file_prefix``, split into raw fields."""
    picked = lines.filter(F.col("file_name").startswith(file_prefix))
    cleaned = picked.select("file_name", "line_no", "line",
                            clean_line(F.col("line"), F.col("line_no")).alias("_text"))
    data = cleaned.filter((F.col("line_no") > 1) & (F.col("_text") != ""))
    return data.withColumn("_fields", split_fields(F.col("_text")))


def typed_fields(split: DataFrame, names) -> DataFrame:
    """Adds one column per expected field: unquoted text, null for a missing-value token."""
    return split.select("*", *[null_token(unquote(F.get("_fields", F.lit(i)))).alias(f"_raw_{n}")
                               for i, n in enumerate(names)])


def parse_failures(parsed: DataFrame, checks) -> DataFrame:
    """Per column: values present in the file that did not parse."""
    agg = parsed.agg(*[F.count_if(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()).alias(c) for c in checks])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failed")) for c in checks]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def transactions_from_lines(lines: DataFrame, file_prefix: str = "txn_manual_"):
    """(typed transactions, quarantined lines, parse failures) of transaction uploads."""
    split = split_lines(lines, file_prefix)
    n = len(TRANSACTION_FIELDS)
    good = typed_fields(split.filter(F.size("_fields") == n), TRANSACTION_FIELDS)
    quarantine = split.filter(F.size("_fields") != n).select("file_name", "line_no", "line")
    parsed = good.select(
        "*",
        F.col("_raw_transaction_id").alias("transaction_id"),
        F.col("_raw_customer_id").alias("customer_id"),
        parse_timestamp(F.col("_raw_txn_timestamp")).alias("txn_timestamp"),
        parse_decimal(F.col("_raw_amount")).alias("amount"),
        F.col("_raw_txn_type").alias("txn_type"),
        F.col("_raw_description").alias("description"))
    typed = parsed.select(*TRANSACTION_FIELDS, "file_name", "line_no")
    return typed, quarantine, parse_failures(parsed, ["txn_timestamp", "amount"])


def outcomes_from_lines(lines: DataFrame, file_prefix: str = "outcomes_manual_"):
    """(typed outcomes, quarantined lines, parse failures) of outcome uploads."""
    split = split_lines(lines, file_prefix)
    n = len(OUTCOME_FIELDS)
    good = typed_fields(split.filter(F.size("_fields") == n), OUTCOME_FIELDS)
    quarantine = split.filter(F.size("_fields") != n).select("file_name", "line_no", "line")
    parsed = good.select(
        "*",
        F.col("_raw_customer_id").alias("customer_id"),
        parse_integer(F.col("_raw_defaulted_within_90d")).alias("defaulted_within_90d"))
    typed = parsed.select(*OUTCOME_FIELDS, "file_name", "line_no")
    return typed, quarantine, parse_failures(parsed, ["defaulted_within_90d"])


def _sql_fields(prefix: str, n: int) -> str:
    nulls = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    return f"""
WITH l AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS t
  FROM landing_csv_lines WHERE starts_with(file_name, '{prefix}')),
d AS (SELECT *, regexp_extract_all(',' || t, ',((?:"(?:[^"]|"")*"|[^,"]|")*)', 1) AS f FROM l WHERE line_no > 1 AND t <> ''),
g AS (SELECT file_name, line_no,
             list_transform(f, lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS u
      FROM d WHERE len(f) = {n}),
v AS (SELECT file_name, line_no, list_transform(u, lambda x: CASE WHEN x IN ({nulls}) THEN NULL ELSE x END) AS v FROM g)"""


# DuckDB statements of the typed tables, over a view ``landing_csv_lines``.
CSV_TRANSACTIONS_INGEST_SQL = _sql_fields("txn_manual_", len(TRANSACTION_FIELDS)) + f"""
SELECT v[1] AS transaction_id, v[2] AS customer_id,
       CASE WHEN regexp_full_match(v[3], '{TIMESTAMP_PATTERN[1:-1]}')
            THEN CAST(try_strptime(replace(v[3], 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS txn_timestamp,
       CASE WHEN regexp_full_match(v[4], '{DECIMAL_PATTERN[1:-1]}') THEN TRY_CAST(v[4] AS DOUBLE) END AS amount,
       v[5] AS txn_type, v[6] AS description, file_name, line_no
FROM v
"""

CSV_OUTCOMES_INGEST_SQL = _sql_fields("outcomes_manual_", len(OUTCOME_FIELDS)) + f"""
SELECT v[1] AS customer_id,
       CASE WHEN regexp_full_match(v[2], '{INTEGER_PATTERN[1:-1]}') THEN TRY_CAST(v[2] AS INTEGER) END AS defaulted_within_90d,
       file_name, line_no
FROM v
"""
