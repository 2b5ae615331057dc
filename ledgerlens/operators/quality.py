"""Data-quality checks that report findings as rows and never change the data.

Counts that share a scan are computed in one aggregation.  Checks that need a
grouping (duplicates, distinct ids) group with partial aggregation, so no check
collects a table, a key or a range of ids into one task or to the driver.
"""

import math
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import Window

from ledgerlens.functions import amounts, ids
from ledgerlens.operators.dealing import dealt
from ledgerlens.operators.ordering import exact_quantiles
from ledgerlens.session import job_folder

AMOUNT = "amount"


def _null_aware(df: DataFrame, name: str) -> Column:
    """A column where NaN amounts count as null."""
    if name == AMOUNT:
        return amounts.clean_amount(AMOUNT)
    return F.col(name)


def _stack(rows) -> Column:
    """An exploded array of structs: turns computed scalars into rows."""
    return F.explode(F.array(*rows))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: table, column, simple type name, row count and non-null count."""
    types = dict(df.dtypes)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(_null_aware(df, c)).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(types[c]).alias("data_type"), F.col("_rows").alias("row_count"),
                     F.col(f"_nn_{i}").alias("non_null"))
            for i, c in enumerate(df.columns)]
    return agg.select(_stack(rows).alias("r")).select("r.*")


def table_profile(tables) -> DataFrame:
    """``column_profile`` of several (name, DataFrame) pairs."""
    return reduce(DataFrame.unionByName, [column_profile(df, n) for n, df in tables])


def null_counts(tables) -> DataFrame:
    """Columns holding at least one null (NaN amounts count as null)."""
    prof = table_profile(tables)
    return (prof.select("table_name", "column_name", (F.col("row_count") - F.col("non_null")).alias("nulls"))
            .filter(F.col("nulls") > 0))


def surplus_rows(df: DataFrame, cols=None) -> Column:
    """Rows minus distinct rows over ``cols`` (all columns by default), as one value.

    Nulls equal nulls and NaN equals NaN, as in Spark's grouping."""
    cols = list(cols or df.columns)
    grouped = dealt(df.select(*cols), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"))


def duplicate_rows(tables) -> DataFrame:
    """Surplus copies of whole rows per table."""
    return reduce(DataFrame.unionByName, [
        surplus_rows(df).select(F.lit(n).alias("table_name"), "surplus_rows") for n, df in tables])


def duplicate_keys(tables_and_keys) -> DataFrame:
    """Surplus rows per business key; all null keys count as one value."""
    parts = []
    for name, df, key in tables_and_keys:
        parts.append(surplus_rows(df, [key]).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "surplus_rows",
            (F.col("surplus_rows") > 0).alias("warn")))
    return reduce(DataFrame.unionByName, parts)


def id_stats(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """min, max, distinct count and missing count of the numbers inside ids."""
    n = ids.id_number(column, prefix)
    agg = df.select(n.alias("_id")).agg(
        F.min("_id").alias("min_id"), F.max("_id").alias("max_id"),
        F.count_distinct("_id").alias("distinct_ids"))
    missing = F.col("max_id") - F.col("min_id") + 1 - F.col("distinct_ids")
    return agg.select(
        "min_id", "max_id",
        F.when(F.col("min_id").isNotNull(), F.col("distinct_ids")).alias("distinct_ids"),
        missing.alias("missing_ids"),
        (missing == 0).alias("contiguous"))


def id_contiguity(checks) -> DataFrame:
    """For each (table name, DataFrame, column, prefix): id range and whether it is contiguous."""
    parts = [id_stats(df, col, prefix).select(
        F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), F.lit(prefix).alias("prefix"), "*")
        for name, df, col, prefix in checks]
    return reduce(DataFrame.unionByName, parts)


GAP_BUCKET = 1 << 20


def id_gaps(df: DataFrame, column: str, prefix: str, bucket: int = GAP_BUCKET) -> DataFrame:
    """Every maximal run of numbers missing between the smallest and largest id.

    The distinct numbers are cut into buckets of ``bucket`` consecutive values.
    Gaps inside a bucket come from ``lead`` over a window partitioned by the
    bucket; gaps that cross buckets come from the per-bucket minimum and
    maximum, a table with one row per non-empty bucket.  No step orders the
    whole id range in one partition."""
    nums = (df.select(ids.id_number(column, prefix).alias("n")).filter(F.col("n").isNotNull())
            .distinct().withColumn("b", F.floor(F.col("n") / F.lit(bucket)).cast("bigint")))
    w = Window.partitionBy("b").orderBy("n")
    inner = (nums.withColumn("nxt", F.lead("n").over(w))
             .filter(F.col("nxt") > F.col("n") + 1)
             .select((F.col("n") + 1).alias("gap_start"), (F.col("nxt") - 1).alias("gap_end")))
    per_bucket = nums.groupBy("b").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    wb = Window.orderBy("b")
    across = (per_bucket.withColumn("next_lo", F.lead("lo").over(wb))
              .filter(F.col("next_lo") > F.col("hi") + 1)
              .select((F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end")))
    gaps = inner.unionByName(across)
    return gaps.select("gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("gap_size"))


def amount_describe(txns: DataFrame) -> DataFrame:
    """count, mean, sample deviation, extremes and exact quartiles of amounts (NaN and null skipped)."""
    a = F.col(AMOUNT)
    values = txns.select(amounts.clean_amount(AMOUNT).alias(AMOUNT)).filter(a.isNotNull())
    q1, median, q3 = (F.lit(q).cast("double") for q in exact_quantiles(values, AMOUNT, [0.25, 0.5, 0.75]))
    agg = values.agg(F.count(a).alias("count"), F.sum(a).alias("_sum"), F.stddev_samp(a).alias("std"),
                     F.min(a).alias("min"), F.max(a).alias("max"))
    return agg.select("count", amounts.mean_amount(F.col("_sum"), F.col("count")).alias("mean"), "std", "min",
                      q1.alias("q1"), median.alias("median"), q3.alias("q3"), "max")


def _bounds(txns: DataFrame) -> Column:
    """Scalar subquery: the credit and debit outlier bounds over the whole table.

    Both come from one aggregation conditional on the sign, so a plan that
    needs both scans the amounts once for them."""
    a = amounts.clean_amount(AMOUNT)
    credit, debit = F.when(a > 0, a), F.when(a < 0, a)
    bounds = txns.agg(F.struct(
        (F.avg(credit) + 3 * F.stddev_samp(credit)).alias("credit"),
        (F.avg(debit) - 3 * F.stddev_samp(debit)).alias("debit")).alias("b"))
    return bounds.scalar()


def _side_bound(txns: DataFrame, side: str) -> Column:
    return _bounds(txns)[side]


def credit_outliers(txns: DataFrame) -> DataFrame:
    """Credits strictly above the credit mean plus three sample deviations."""
    a = amounts.clean_amount(AMOUNT)
    return txns.filter((a > 0) & (a > _side_bound(txns, "credit")))


def debit_outliers(txns: DataFrame) -> DataFrame:
    """Debits strictly below the debit mean minus three sample deviations."""
    a = amounts.clean_amount(AMOUNT)
    return txns.filter((a < 0) & (a < _side_bound(txns, "debit")))


def outlier_preview(txns: DataFrame, per_side: int = 5) -> DataFrame:
    """The first outliers of each side in file order, numbered from 1."""
    cols = ["transaction_id", "customer_id", "txn_timestamp", "amount", "source_file", "line_no"]
    both = (credit_outliers(txns).select(F.lit("credit").alias("side"), *cols)
            .unionByName(debit_outliers(txns).select(F.lit("debit").alias("side"), *cols)))
    w = Window.partitionBy("side").orderBy("source_file", "line_no")
    ranked = both.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= per_side)
    return ranked.select("side", F.col("position").cast("int").alias("position"), *cols)


def malformed_ids(checks) -> DataFrame:
    """Rows per (table, column) whose id is null or not of its standard form."""
    parts = []
    for name, df, col, prefix, digits in checks:
        agg = df.agg(
            F.count_if(F.col(col).isNull()).alias("null"),
            F.count_if(F.col(col).isNotNull() & ~ids.is_standard_id(col, prefix, digits)).alias("nonstandard"))
        parts.append(agg.select(_stack([
            F.struct(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(p).alias("problem"), F.col(p).cast("bigint").alias("rows"))
            for p in ("null", "nonstandard")]).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts).filter(F.col("rows") > 0)


WARN_CHECKS = ("nulls", "duplicate_rows", "duplicate_keys", "id_missing", "credit_outliers", "debit_outliers")


def value_counts(df: DataFrame, id_columns, with_amounts: bool) -> DataFrame:
    """How often each whole row, id, amount and null occurs, from one scan, as (kind, value, amount, n).

    Every row of ``df`` becomes a few narrow entries, which one grouping counts:
    'row' with a 128-bit hash of all columns, 'id:COLUMN' with the id, 'amount'
    with the number, and 'null' with the name of each column that is null.  Each
    count is taken before the shuffle as well, so a value that is everywhere is
    one row per input split."""
    names = df.columns
    digest = F.concat_ws(":", F.hex(F.xxhash64(*names)), F.hex(F.xxhash64(F.lit(1), *reversed(names))))
    none = F.lit(None).cast("double")

    def entry(kind, value, amount=none):
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"), amount.alias("amount"))

    entries = [entry("row", digest), *[entry(f"id:{c}", F.col(c)) for c in id_columns]]
    entries += [F.when(_null_aware(df, c).isNull(), entry("null", F.lit(c))) for c in names]
    if with_amounts:
        a = amounts.clean_amount(AMOUNT)
        entries.append(F.when(a.isNotNull(), entry("amount", F.lit(None), a)))
    return (df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*")
            .groupBy("kind", "value", "amount").agg(F.count(F.lit(1)).alias("n")))


def _amount_findings(counts: DataFrame) -> dict:
    """Statistics and outliers of counted amounts; deviations are taken from the mean, known by then."""
    v, n = F.col("amount"), F.col("n")
    sides = {"amount": F.lit(True), "credit": v > 0, "debit": v < 0}
    first = counts.agg(F.min(v).alias("min"), F.max(v).alias("max"), *[
        x for s, on in sides.items() for x in (F.sum(F.when(on, n)).alias(f"{s}_n"), F.sum(F.when(on, n * v)).alias(f"{s}_sum"))]).first()
    size = {s: first[f"{s}_n"] or 0 for s in sides}
    mean = {s: first[f"{s}_sum"] / size[s] if size[s] else None for s in sides}
    squares = counts.agg(*[F.sum(F.when(on, n * (v - F.lit(mean[s])) * (v - F.lit(mean[s])))).alias(s) for s, on in sides.items()]).first()
    std = {s: math.sqrt(squares[s] / (size[s] - 1)) if size[s] > 1 else None for s in sides}
    outliers = {}
    for side, sign in (("credit", 1), ("debit", -1)):
        beyond = (v - F.lit(mean[side]) - F.lit(3 * sign * std[side])) * sign > 0 if std[side] is not None else F.lit(False)
        outliers[side] = F.coalesce(F.sum(F.when(sides[side] & beyond, n)), F.lit(0)).alias(side)
    found = counts.agg(*outliers.values()).first()
    q1, median, q3 = exact_quantiles(counts, "amount", [0.25, 0.5, 0.75], weight="n")
    return {"amount_count": size["amount"], "amount_mean": mean["amount"], "amount_std": std["amount"], "amount_min": first["min"],
            "amount_q1": q1, "amount_median": median, "amount_q3": q3, "amount_max": first["max"],
            "credit_outliers": found.credit, "debit_outliers": found.debit}


REPORT_SCHEMA = "table_name string, check string, column_name string, value double, status string"


def quality_report(df: DataFrame, table_name: str, key: str, id_checks, with_amounts: bool) -> DataFrame:
    """All findings of one table as (table_name, check, column_name, value, status) rows.

    The table is read once: its ``value_counts`` are stored, and every finding
    is a small aggregation of them."""
    spark = df.sparkSession
    path = job_folder(spark, "value_counts", uuid.uuid4().hex)
    counts = value_counts(df, sorted({key, *[c for c, _ in id_checks]}), with_amounts)
    counts.write.partitionBy("kind").parquet(path)
    stored = spark.read.schema(counts.schema).parquet(path)
    # One row per kind, and one per column with nulls.
    kinds = {r.kind: r for r in stored.groupBy("kind").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("surplus")).collect()}
    nulls = {r.value: r.n for r in stored.filter("kind = 'null'").collect()}
    rows = kinds["row"].n if kinds else 0
    found = [("rows", None, rows), ("columns", None, len(df.columns))]
    for c in df.columns:
        found.append(("non_null", c, rows - nulls.get(c, 0)))
        if c in nulls:
            found.append(("nulls", c, nulls[c]))
    found += [("duplicate_rows", None, kinds["row"].surplus if kinds else 0),
              ("duplicate_keys", key, kinds[f"id:{key}"].surplus if kinds else 0)]
    for column, prefix in id_checks:
        st = id_stats(stored.filter(F.col("kind") == f"id:{column}"), "value", prefix).first()
        found += [("id_min", column, st.min_id), ("id_max", column, st.max_id), ("id_missing", column, st.missing_ids)]
    if with_amounts:
        found += [(check, AMOUNT, value) for check, value in _amount_findings(stored.filter("kind = 'amount'")).items()]
    return spark.createDataFrame(
        [(table_name, check, column, None if value is None else float(value),
          "warning" if check in WARN_CHECKS and (value or 0) > 0 else "info") for check, column, value in found], REPORT_SCHEMA)


def transactions_quality_report(txns: DataFrame, table_name: str = "bank_txns") -> DataFrame:
    return quality_report(txns, table_name, "transaction_id",
                          [("transaction_id", "T"), ("customer_id", "CUST_")], with_amounts=True)


def outcomes_quality_report(outcomes: DataFrame, table_name: str = "loan_outcomes") -> DataFrame:
    return quality_report(outcomes, table_name, "customer_id", [("customer_id", "CUST_")], with_amounts=False)


# DuckDB statements of the checks above, over views named after the tables.
_TABLE_COLUMNS = {
    "bank_txns": [("transaction_id", "string"), ("customer_id", "string"), ("txn_timestamp", "timestamp_ntz"),
                  ("amount", "double"), ("txn_type", "string"), ("description", "string"),
                  ("received_at", "timestamp_ntz"), ("source_file", "string"), ("line_no", "bigint")],
    "loan_outcomes": [("customer_id", "string"), ("defaulted_within_90d", "int"), ("recorded_at", "timestamp_ntz"),
                      ("source_file", "string"), ("line_no", "bigint")],
}


def _sql_non_null(col: str) -> str:
    if col == AMOUNT:
        return "count(CASE WHEN isnan(amount) THEN NULL ELSE amount END)"
    return f"count({col})"


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{ty}' AS data_type, count(*) AS row_count, "
    f"{_sql_non_null(c)} AS non_null FROM {t}"
    for t, cols in _TABLE_COLUMNS.items() for c, ty in cols)

NULL_COUNTS_SQL = f"""
SELECT table_name, column_name, row_count - non_null AS nulls FROM ({TABLE_PROFILE_SQL}) WHERE row_count > non_null
"""

DUPLICATE_ROWS_SQL = """
SELECT 'bank_txns' AS table_name, (SELECT count(*) FROM bank_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_txns)) AS surplus_rows
UNION ALL
SELECT 'loan_outcomes', (SELECT count(*) FROM loan_outcomes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_outcomes))
"""

DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'bank_txns' AS table_name, 'transaction_id' AS key_column,
         (SELECT count(*) FROM bank_txns) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id FROM bank_txns)) AS surplus_rows
  UNION ALL
  SELECT 'loan_outcomes', 'customer_id',
         (SELECT count(*) FROM loan_outcomes) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM loan_outcomes)))
SELECT table_name, key_column, surplus_rows, surplus_rows > 0 AS warn FROM k
"""


def _sql_id_number(col: str, prefix: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^{prefix}([0-9]+)', 1), '') AS BIGINT)"


def _sql_id_stats(table: str, col: str, prefix: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, '{prefix}' AS prefix, min(n) AS min_id, max(n) AS max_id,
       CASE WHEN min(n) IS NULL THEN NULL ELSE count(DISTINCT n) END AS distinct_ids,
       max(n) - min(n) + 1 - count(DISTINCT n) AS missing_ids,
       max(n) - min(n) + 1 - count(DISTINCT n) = 0 AS contiguous
FROM (SELECT {_sql_id_number(col, prefix)} AS n FROM {table})"""


ID_CONTIGUITY_SQL = "\nUNION ALL\n".join([
    _sql_id_stats("bank_txns", "transaction_id", "T"),
    _sql_id_stats("bank_txns", "customer_id", "CUST_"),
    _sql_id_stats("loan_outcomes", "customer_id", "CUST_")])

TRANSACTION_ID_GAPS_SQL = f"""
WITH n AS (SELECT DISTINCT {_sql_id_number('transaction_id', 'T')} AS n FROM bank_txns),
     s AS (SELECT n, lead(n) OVER (ORDER BY n) AS nxt FROM n WHERE n IS NOT NULL)
SELECT n + 1 AS gap_start, nxt - 1 AS gap_end, nxt - n - 1 AS gap_size FROM s WHERE nxt > n + 1
"""

_SQL_AMOUNTS = "(SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM bank_txns)"

AMOUNT_DESCRIBE_SQL = f"""
SELECT count(a) AS count,
       CAST(sum(CAST(round(a * 100) AS BIGINT)) AS DOUBLE) / 100.0 / count(a) AS mean,
       stddev_samp(a) AS std, min(a) AS min,
       quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median, quantile_cont(a, 0.75) AS q3,
       max(a) AS max
FROM {_SQL_AMOUNTS}
"""

_SQL_CLEAN_ROWS = "(SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a FROM bank_txns)"
_SQL_ROW_COLUMNS = "transaction_id, customer_id, txn_timestamp, amount, txn_type, description, received_at, source_file, line_no"

CREDIT_OUTLIERS_SQL = f"""
SELECT {_SQL_ROW_COLUMNS} FROM {_SQL_CLEAN_ROWS}
WHERE a > 0 AND a > (SELECT avg(a) + 3 * stddev_samp(a) FROM {_SQL_AMOUNTS} WHERE a > 0)
"""

DEBIT_OUTLIERS_SQL = f"""
SELECT {_SQL_ROW_COLUMNS} FROM {_SQL_CLEAN_ROWS}
WHERE a < 0 AND a < (SELECT avg(a) - 3 * stddev_samp(a) FROM {_SQL_AMOUNTS} WHERE a < 0)
"""

OUTLIER_PREVIEW_SQL = f"""
WITH b AS (
  SELECT 'credit' AS side, * FROM ({CREDIT_OUTLIERS_SQL})
  UNION ALL SELECT 'debit' AS side, * FROM ({DEBIT_OUTLIERS_SQL}))
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY source_file, line_no) AS INTEGER) AS position,
       transaction_id, customer_id, txn_timestamp, amount, source_file, line_no
FROM b QUALIFY position <= 5
"""


def _sql_malformed(table: str, col: str, prefix: str, digits: int) -> str:
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, 'null' AS problem, count(*) FILTER (WHERE {col} IS NULL) AS rows FROM {table}
UNION ALL
SELECT '{table}', '{col}', 'nonstandard', count(*) FILTER (WHERE {col} IS NOT NULL AND NOT regexp_full_match({col}, '{prefix}[0-9]{{{digits}}}')) FROM {table}"""


MALFORMED_ID_REPORT_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join([
    _sql_malformed("bank_txns", "transaction_id", "T", 10),
    _sql_malformed("bank_txns", "customer_id", "CUST_", 8),
    _sql_malformed("loan_outcomes", "customer_id", "CUST_", 8)]) + ") WHERE rows > 0"


def _sql_quality_report(table: str, key: str, id_checks, with_amounts: bool) -> str:
    cols = _TABLE_COLUMNS[table]
    parts = [f"SELECT 'rows' AS \"check\", NULL AS column_name, CAST(count(*) AS DOUBLE) AS value FROM {table}",
             f"SELECT 'columns', NULL, {len(cols)}.0"]
    for c, _ in cols:
        parts.append(f"SELECT 'non_null', '{c}', CAST({_sql_non_null(c)} AS DOUBLE) FROM {table}")
        parts.append(f"SELECT 'nulls', '{c}', CAST(count(*) - {_sql_non_null(c)} AS DOUBLE) FROM {table} "
                     f"HAVING count(*) > {_sql_non_null(c)}")
    parts.append(f"SELECT 'duplicate_rows', NULL, CAST((SELECT count(*) FROM {table}) - "
                 f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS DOUBLE)")
    parts.append(f"SELECT 'duplicate_keys', '{key}', CAST((SELECT count(*) FROM {table}) - "
                 f"(SELECT count(*) FROM (SELECT DISTINCT {key} FROM {table})) AS DOUBLE)")
    for col, prefix in id_checks:
        n = _sql_id_number(col, prefix)
        parts.append(f"SELECT 'id_min', '{col}', CAST(min({n}) AS DOUBLE) FROM {table}")
        parts.append(f"SELECT 'id_max', '{col}', CAST(max({n}) AS DOUBLE) FROM {table}")
        parts.append(f"SELECT 'id_missing', '{col}', CAST(max({n}) - min({n}) + 1 - count(DISTINCT {n}) AS DOUBLE) FROM {table}")
    if with_amounts:
        for check, expr in [("amount_count", "count(a)"),
                            ("amount_mean", "CAST(sum(CAST(round(a * 100) AS BIGINT)) AS DOUBLE) / 100.0 / count(a)"),
                            ("amount_std", "stddev_samp(a)"), ("amount_min", "min(a)"),
                            ("amount_q1", "quantile_cont(a, 0.25)"), ("amount_median", "quantile_cont(a, 0.5)"),
                            ("amount_q3", "quantile_cont(a, 0.75)"), ("amount_max", "max(a)")]:
            parts.append(f"SELECT '{check}', 'amount', CAST({expr} AS DOUBLE) FROM {_SQL_AMOUNTS}")
        parts.append(f"SELECT 'credit_outliers', 'amount', CAST((SELECT count(*) FROM ({CREDIT_OUTLIERS_SQL})) AS DOUBLE)")
        parts.append(f"SELECT 'debit_outliers', 'amount', CAST((SELECT count(*) FROM ({DEBIT_OUTLIERS_SQL})) AS DOUBLE)")
    body = "\nUNION ALL\n".join(parts)
    warn = "', '".join(WARN_CHECKS)
    return (f"SELECT '{table}' AS table_name, \"check\", CAST(column_name AS VARCHAR) AS column_name, value, "
            f"CASE WHEN \"check\" IN ('{warn}') AND value > 0 THEN 'warning' ELSE 'info' END AS status FROM (\n{body}\n)")


TRANSACTIONS_QUALITY_REPORT_SQL = _sql_quality_report(
    "bank_txns", "transaction_id", [("transaction_id", "T"), ("customer_id", "CUST_")], True)
OUTCOMES_QUALITY_REPORT_SQL = _sql_quality_report(
    "loan_outcomes", "customer_id", [("customer_id", "CUST_")], False)
