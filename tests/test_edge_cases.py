"""Edge cases of cleaning, aggregation, de-duplication, outliers, scoring and summaries."""

import datetime
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation, features, labels, quality, scoring
from ledgerlens.operators.ordering import with_prefix_totals
from ledgerlens.schemas import OUTCOME_SCHEMA, TRANSACTION_SCHEMA

TS = datetime.datetime(2025, 2, 1, 12, 0, 0)

# Small made-up transactions with nulls, zeros, repeated rows and repeated ids.
EDGE_ROWS = [
    ("T001", "CUST_01", 100.00, "Current acct"),
    ("T002", "CUST_01", -40.00, "PAY-ROLL"),
    ("T004", "CUST_02", 0.00, None),
    ("T005", "CUST_02", None, "tesco4bonus"),
    ("T006", "CUST_04", -25.00, "RE9NT upwork"),
    ("T006", "CUST_04", -25.00, "RE9NT upwork"),
    (None, "CUST_05", 10.00, "Netflix.com"),
    ("TX9", None, 5.00, "rent"),
]
EDGE_LABELS = [("CUST_01", 1), ("CUST_01", 0), ("CUST_02", 0), ("CUST_05", 1), ("CUST_09", 1)]


# File lines of EDGE_ROWS; the repeated row is a copy of the same line.
EDGE_LINES = [2, 3, 4, 5, 6, 6, 7, 8]


def edge_txns(spark):
    rows = [(t, c, TS, a, "credit", d, TS, "f1.csv", n) for (t, c, a, d), n in zip(EDGE_ROWS, EDGE_LINES)]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def edge_outcomes(spark):
    rows = [(c, y, TS, "o1.csv", i + 2) for i, (c, y) in enumerate(EDGE_LABELS)]
    return spark.createDataFrame(rows, OUTCOME_SCHEMA)


def test_numeric_features_and_flags_on_edge_rows(spark):
    got = {r.customer_id: r for r in features.customer_features(edge_txns(spark)).collect()}
    assert set(got) == {"CUST_01", "CUST_02", "CUST_04", "CUST_05"}
    c1 = got["CUST_01"]
    assert (c1.num_transactions, c1.avg_transaction_amount, c1.total_debit, c1.total_credit) == (2, 30.0, -40.0, 100.0)
    assert math.isclose(c1.debit_credit_amount_ratio, 40 / 101)
    assert math.isclose(c1.std_dev_amount, 98.99494936611666)
    assert (c1.has_rent, c1.has_payroll) == (1, 1)
    c2 = got["CUST_02"]
    assert (c2.num_transactions, c2.avg_transaction_amount, c2.total_debit, c2.total_credit, c2.std_dev_amount) == (
        2, 0.0, 0.0, 0.0, 0.0)
    assert (c2.has_tesco, c2.has_bonus, c2.has_rent) == (1, 1, 0)
    c4 = got["CUST_04"]
    assert (c4.num_transactions, c4.total_debit, c4.debit_credit_amount_ratio, c4.std_dev_amount) == (2, -50.0, 50.0, 0.0)
    assert (c4.has_rent, c4.has_payroll) == (1, 1)
    c5 = got["CUST_05"]
    assert (c5.num_transactions, c5.avg_transaction_amount, c5.std_dev_amount, c5.has_netflix) == (0, 10.0, 0.0, 1)


def test_baseline_flags_and_text_on_edge_rows(spark):
    got = {r.customer_id: r for r in features.word_flags(edge_txns(spark)).collect()}
    assert got["CUST_02"].all_desc == " tesco bonus"
    assert (got["CUST_02"].kw_tesco, got["CUST_02"].kw_bonus) == (1, 1)
    assert (got["CUST_01"].kw_rent, got["CUST_01"].kw_payroll) == (0, 0)
    assert got["CUST_04"].all_desc == "re nt upwork re nt upwork"
    assert got["CUST_05"].kw_netflix == 1


def test_first_and_latest_outcome(spark):
    rows = [("C1", 1, datetime.datetime(2025, 5, 1), "b.csv", 2), ("C1", 0, datetime.datetime(2025, 4, 1), "a.csv", 9),
            ("C1", None, datetime.datetime(2025, 6, 1), "c.csv", 2), ("C2", None, TS, "a.csv", 3)]
    df = spark.createDataFrame(rows, OUTCOME_SCHEMA)
    first = {r.customer_id: r.defaulted_within_90d for r in labels.first_outcome(df).collect()}
    assert first == {"C1": 0, "C2": None}
    latest = {r.customer_id: r.defaulted_within_90d for r in labels.latest_outcome(df).collect()}
    assert latest == {"C1": 1}
    conflicts = labels.outcome_conflicts(df).collect()
    assert [(r.customer_id, r.rows, r.zeros, r.ones, r.latest_label) for r in conflicts] == [("C1", 3, 1, 1, 1)]


def test_duplicate_counts_and_id_contiguity(spark):
    df = edge_txns(spark)
    assert quality.surplus_rows(df).first()[0] == 1
    assert quality.surplus_rows(df, ["transaction_id"]).first()[0] == 1
    stats = quality.id_stats(df, "transaction_id", "T").first()
    assert (stats.min_id, stats.max_id, stats.distinct_ids, stats.missing_ids, stats.contiguous) == (1, 6, 5, 1, False)
    none = quality.id_stats(df.filter(F.lit(False)), "transaction_id", "T").first()
    assert none.contiguous is None and none.min_id is None


def _amount_rows(spark, amounts):
    rows = [(f"T{i:03d}", "C", TS, a, "credit", "x", TS, "f.csv", i) for i, a in enumerate(amounts)]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_outliers_need_enough_rows_per_side(spark):
    flagged = quality.credit_outliers(_amount_rows(spark, [10.0] * 10 + [1000.0])).collect()
    assert [r.amount for r in flagged] == [1000.0]
    assert quality.credit_outliers(_amount_rows(spark, [10.0] * 9 + [1000.0])).count() == 0
    flagged = quality.debit_outliers(_amount_rows(spark, [-10.0] * 10 + [-1000.0])).collect()
    assert [r.amount for r in flagged] == [-1000.0]
    assert quality.debit_outliers(_amount_rows(spark, [-10.0] * 9 + [-1000.0])).count() == 0


def test_quartiles_interpolate_linearly(spark):
    d = quality.amount_describe(_amount_rows(spark, [1.0, 2.0, 3.0, 10.0, float("nan"), None])).first()
    assert (d["count"], d.q1, d.median, d.q3, d["min"], d["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)


def test_gaps_match_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    nums = sorted(rnd.sample(range(1, 400), 150))
    df = spark.createDataFrame([(f"T{n:05d}",) for n in nums] + [("TX1",), (None,), ("T0007A",)], "transaction_id string")
    present = set(nums) | {7}
    expected, start = [], None
    for n in range(min(present), max(present) + 2):
        if n not in present and n <= max(present):
            start = n if start is None else start
        elif start is not None:
            expected.append((start, n - 1, n - start))
            start = None
    got = sorted(tuple(r) for r in quality.id_gaps(df, "transaction_id", "T", bucket=16).collect())
    assert got == expected


def test_prefix_totals_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([0.1, 0.2, 0.3, rnd.random()]), f"k{i:03d}", rnd.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "p double, k string, v long")
    got = {(r.p, r.k): r.v_before for r in with_prefix_totals(df, ["p", "k"], ["v"], n_buckets=8).collect()}
    running = 0
    for p, k, v in sorted(rows):
        assert got[(p, k)] == running
        running += v


def test_auc_matches_pair_counting(spark):
    rnd = random.Random(11)
    rows = [(f"c{i}", round(rnd.random(), 1), rnd.randint(0, 1), rnd.randint(0, 1)) for i in range(200)]
    df = spark.createDataFrame(rows, "customer_id string, p double, label int, prediction int")
    pos = [p for _, p, y, _ in rows if y == 1]
    neg = [p for _, p, y, _ in rows if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    got = evaluation.evaluate(df.withColumn("z", F.lit(0.0))).first()
    pos2 = [max(p, 0.01) for _, p, y, _ in rows if y == 1]
    neg2 = [max(p, 0.01) for _, p, y, _ in rows if y == 0]
    pairs = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos2, neg2))
    assert math.isclose(got.auc, pairs / (len(pos2) * len(neg2)))
    assert got.customers == 200 and got.positives == len(pos2)


def _coefficients(spark, rows):
    return spark.createDataFrame(rows, "model_version string, term string, weight double, status string, "
                                       "trained_at timestamp_ntz")


TERMS = ["intercept", "txn_count", "total_debit", "total_credit", "avg_amount",
         "kw_rent", "kw_netflix", "kw_tesco", "kw_payroll", "kw_bonus"]


def test_model_load_refuses_missing_ambiguous_or_incomplete(spark):
    full = [("v1", t, 0.0, "active", TS) for t in TERMS]
    assert len(scoring.active_model_rows(_coefficients(spark, full)).collect()) == 10
    with pytest.raises(scoring.ModelError):
        scoring.active_model_rows(_coefficients(spark, [(v, t, w, "retired", ts) for v, t, w, _, ts in full]))
    with pytest.raises(scoring.ModelError):
        scoring.active_model_rows(_coefficients(spark, full + [("v2", t, 0.0, "active", TS) for t in TERMS]))
    with pytest.raises(scoring.ModelError):
        scoring.active_model_rows(_coefficients(spark, full[:-1]))


def test_probability_one_half_splits_the_two_class_rules(spark):
    weights = {t: 0.0 for t in TERMS}
    # A made-up request body for this check.
    body = '{"customer_id": "C1", "txn_count": 1, "total_debit": -1, "total_credit": 1, "avg_amount": 0}'
    req = spark.createDataFrame([(1, TS, "keyed", body)], "request_id long, received_at timestamp_ntz, "
                                                            "variant string, body string")
    valid = scoring.validate_requests(req)
    keyed = scoring.score_keyed(valid, weights, keep=("request_id",)).first()
    plain = scoring.score_plain(valid, weights, keep=("request_id",)).first()
    assert (keyed.probability, keyed.prediction) == (0.5, 0)
    assert (plain.probability, plain.prediction) == (0.5, 1)


def test_rounding_goes_half_to_even(spark):
    df = spark.createDataFrame([(0.12345,), (0.12355,), (0.5,)], "p double")
    got = [r[0] for r in df.select(scoring.round4_half_even(F.col("p"))).collect()]
    assert got == [round(0.12345 * 10000) / 10000, round(0.12355 * 10000) / 10000, 0.5]


def test_drop_copies_keeps_one_row_per_file_line(spark):
    df = edge_txns(spark)
    kept = features.drop_copies(df)
    assert kept.count() == df.count() - 1
    assert kept.filter(F.col("transaction_id") == "T006").count() == 1


def test_exact_quantiles_match_percentile(spark):
    from ledgerlens.operators.ordering import exact_quantiles

    rnd = random.Random(5)
    big = [1e300, -1e300, 5e-324, float("inf"), float("-inf")]
    for n in (0, 1, 2, 7, 500):
        vals = [round(rnd.uniform(-100, 100), 2) if rnd.random() > 0.3 else float(rnd.randint(0, 3)) for _ in range(n)]
        vals += big if n == 500 else []
        df = spark.createDataFrame([(v, 1) for v in vals] + [(v, 2) for v in vals[:n // 2]], "a double, n int")
        for weight, rows in (("n", df.withColumn("a", F.explode(F.array_repeat("a", F.col("n"))))), (None, df)):
            want = rows.agg(F.percentile("a", [0.25, 0.5, 0.75])).first()[0] or [None] * 3
            got = exact_quantiles(df, "a", [0.25, 0.5, 0.75], weight)
            assert all(x == y or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12) for x, y in zip(got, want)), n


def test_the_quality_report_reads_the_table_once_and_handles_an_empty_one(spark, sf_small):
    from ledgerlens.sources import tables

    txns = tables.transactions(spark, sf_small)
    plan = quality.value_counts(txns, ["customer_id"], True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("bank_txns.parquet") == 1
    report = {(r["check"], r.column_name): r.value for r in quality.transactions_quality_report(txns.limit(0)).collect()}
    assert report["rows", None] == report["duplicate_keys", "transaction_id"] == report["credit_outliers", "amount"] == 0
    assert report["amount_mean", "amount"] is None and report["id_min", "customer_id"] is None


def test_text_after_a_request_body_is_rejected(spark):
    from ledgerlens.operators import scoring

    body = '{"txn_count":1,"total_debit":1,"total_credit":1,"avg_amount":1}'
    bodies = [body, f" {body} ", f"{body} garbage", body + body, f"{body},0", f"{body}] x"]
    rows = spark.createDataFrame([(i, "plain", b) for i, b in enumerate(bodies)], "request_id long, variant string, body string")
    got = {r.request_id: r.reason for r in scoring.validate_requests(rows).collect()}
    assert got == {0: None, 1: None, 2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json"}


def test_log_loss_counts_customers_with_certain_predictions(spark):
    from ledgerlens.operators import evaluation

    rows = [(1.0, 1, 1, 800.0), (0.0, 1, 0, -800.0), (1.0, 0, 1, 800.0), (0.0, 0, 0, -800.0)]
    df = spark.createDataFrame(rows, "p double, label int, prediction int, z double")
    assert evaluation.evaluate(df).first().log_loss == 400.0
