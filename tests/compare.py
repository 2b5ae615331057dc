"""Comparison of a Spark result with rows from DuckDB."""

import datetime
import decimal
import math

import duckdb

TABLES = ("bank_txns", "loan_outcomes", "score_requests", "model_coefficients", "landing_csv_lines")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def assert_same(spark_df, data_dir: str, sql: str, key=None, rel=1e-9, abs_tol=1e-9):
    names, expected = duck_rows(data_dir, sql)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if key:
        idx = [names.index(k) for k in key]
        kf = lambda r: [(_sort_key((r[i],))) for i in idx]
    else:
        kf = _sort_key
    got.sort(key=kf)
    expected.sort(key=kf)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)), (g, e)
