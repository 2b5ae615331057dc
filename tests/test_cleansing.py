"""Cleansing and regular payments on small made-up rows, and the jobs over whole tables against SQL."""

import datetime

import pytest

from ledgerlens import queries
from ledgerlens.operators.regular_payments import REGULAR_PAYMENTS_SQL, regular_payments
from ledgerlens.plans import cleansing, point_in_time, scoring_jobs
from ledgerlens.schemas import TRANSACTION_SCHEMA
from tests.compare import assert_same


def _txns(spark, rows):
    """(id, customer, month, amount, type, description, day received, line) as transactions."""
    at = lambda m, d=1: datetime.datetime(2024 + (m - 1) // 12, (m - 1) % 12 + 1, d)
    return spark.createDataFrame([(i, c, at(m), a, k, t, at(1, d), "f", n) for i, c, m, a, k, t, d, n in rows], TRANSACTION_SCHEMA)


def test_ids_are_repaired_and_rows_that_belong_nowhere_quarantined(spark, tmp_path_factory):
    rows = [(" t0000000001 ", "cust_00000001", 1, 5.0, "DEBIT", "x", 1, 2), ("T0000000001", "CUST_00000001", 1, -5.0, None, "x", 3, 3),
            ("T0000000002", "CUST_00000001", 1, float("nan"), "Credit", None, 1, 4), ("T0000000003\n", "CUST_1", 1, 1.0, "credit", "x", 1, 5),
            ("T-3", "CUST_00000001", 1, 1.0, "credit", "x", 9, 6), (None, None, 1, 1.0, "credit", "x", 1, 7)]
    folder = str(tmp_path_factory.mktemp("cleansing"))
    clean = cleansing.run_cleansing(spark, _txns(spark, rows), folder)
    assert sorted((r.transaction_id, r.customer_id, r.amount, r.txn_type) for r in clean.collect()) == [
        ("T0000000001", "CUST_00000001", -5.0, "debit"), ("T0000000002", "CUST_00000001", None, "credit")]
    reasons = {r.line_no: r.reason for r in spark.read.parquet(f"{folder}/quarantine").collect()}
    assert reasons == {5: "invalid:customer_id", 6: "invalid:transaction_id", 7: "invalid:transaction_id"}
    again = cleansing.run_cleansing(spark, clean, f"{folder}/again")
    assert sorted(map(str, again.collect())) == sorted(map(str, clean.collect()))


def test_a_missing_month_ends_a_run_and_a_new_year_does_not(spark):
    months = [11, 12, 13, 15, 16, 17, 18, 18]
    rows = [(f"T{n}", "a", m, -9.0, "debit", "Rent 4!", 1, n) for n, m in enumerate(months)]
    rows += [rows[0], ("T8", "a", 14, 9.0, "credit", "rent", 1, 8), ("T9", "a", 14, 0.0, "debit", "rent", 1, 9)]
    got = sorted(tuple(r) for r in regular_payments(_txns(spark, rows)).collect())
    day = datetime.date
    assert got == [("a", "rent", "debit", day(2024, 11, 1), day(2025, 1, 1), 3, -27.0), ("a", "rent", "debit", day(2025, 3, 1), day(2025, 6, 1), 5, -45.0)]


@pytest.mark.parametrize("job, sql", [
    (queries.cleansed_transactions, cleansing.CLEANSED_TRANSACTIONS_SQL), (queries.regular_payments, REGULAR_PAYMENTS_SQL),
    (queries.default_score_reasons, scoring_jobs.DEFAULT_SCORE_REASONS_SQL),
    (queries.score_requests_from_history, point_in_time.SCORE_REQUESTS_FROM_HISTORY_SQL)])
def test_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql, rel=1e-6, abs_tol=1e-6)
