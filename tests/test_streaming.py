"""Streams stopped part-way and restarted give the same final result as one batch pass."""

import glob
import math
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators import features, scoring
from ledgerlens.schemas import SCORE_REQUEST_SCHEMA, TRANSACTION_SCHEMA
from ledgerlens.sources import tables
from ledgerlens.streaming import common, customer_features, daily_spend
from ledgerlens.streaming import scoring as stream_scoring


def _land(spark, df, folder, phase, start_time):
    """Writes ``df`` as one file per arrival day under folder/phase, oldest first."""
    out = os.path.join(folder, phase)
    (df.withColumn("_d", F.to_date("received_at")).repartition("_d")
     .write.partitionBy("_d").parquet(out))
    stamp = start_time
    for day_dir in sorted(glob.glob(os.path.join(out, "_d=*"))):
        for f in glob.glob(os.path.join(day_dir, "*.parquet")):
            os.utime(f, (stamp, stamp))
        stamp += 10
    return stamp


def _two_phase(spark, df, split_day):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "landing")
    t = _land(spark, df.filter(F.to_date("received_at") <= F.lit(split_day)), landing, "p1", 1_600_000_000)
    return folder, landing, lambda: _land(spark, df.filter(F.to_date("received_at") > F.lit(split_day)),
                                          landing, "p2", t + 100)


def test_customer_features_stream_restarts(spark, sf_small):
    txns = tables.transactions(spark, sf_small)
    folder, landing, land_rest = _two_phase(spark, txns, "2025-03-01")
    files = f"{landing}/*/_d=*/*.parquet"
    state = os.path.join(folder, "state")
    customer_features.run(spark, common.landing_stream(spark, files, TRANSACTION_SCHEMA, 5), state)
    land_rest()
    got = {r.customer_id: r for r in customer_features.run(
        spark, common.landing_stream(spark, files, TRANSACTION_SCHEMA, 5), state).collect()}
    want = {r.customer_id: r for r in features.customer_features(txns).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        for c in w.asDict():
            a, b = w[c], g[c]
            if isinstance(a, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (k, c, a, b)
            else:
                assert a == b, (k, c, a, b)


def test_daily_windows_stream_restarts_and_diverts_late_rows(spark, sf_small):
    txns = tables.transactions(spark, sf_small)
    folder, landing, land_rest = _two_phase(spark, txns, "2025-04-10")
    files = f"{landing}/*/_d=*/*.parquet"
    state = os.path.join(folder, "state")
    daily_spend.run(spark, common.landing_stream(spark, files, TRANSACTION_SCHEMA, 3), state)
    land_rest()
    got = {(r.customer_id, r.day): (r.txn_rows, r.total_debit, r.total_credit) for r in daily_spend.run(
        spark, common.landing_stream(spark, files, TRANSACTION_SCHEMA, 3), state).collect()}
    keyed = txns.filter(F.col("customer_id").isNotNull())
    deadline = F.date_add(F.to_date("txn_timestamp"), 1).cast("timestamp_ntz") + F.expr("INTERVAL 72 HOURS")
    on_time = keyed.filter(F.col("received_at") < deadline)
    a = F.nanvl("amount", F.lit(None).cast("double"))
    want = {(r.customer_id, r.day): (r.n, r.d, r.c) for r in on_time.groupBy(
        "customer_id", F.to_date("txn_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0.0)).alias("d"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("c")).collect()}
    assert got.keys() == want.keys()
    for k, (n, d, c) in want.items():
        assert got[k][0] == n and math.isclose(got[k][1], d, abs_tol=1e-6) and math.isclose(got[k][2], c, abs_tol=1e-6)
    late = spark.read.parquet(os.path.join(state, "late"))
    assert late.count() == keyed.count() - on_time.count()


def test_a_transaction_dated_in_the_future_displaces_no_accepted_row(spark):
    rows = [("2025-01-01 10:00:00", "2025-01-01 12:00:00"), ("2026-01-01 10:00:00", "2025-01-02 12:00:00"),
            ("2025-01-01 11:00:00", "2025-01-03 12:00:00"), ("2025-01-01 11:00:00", "2025-01-06 12:00:00")]
    txns = spark.createDataFrame(rows, "t string, r string").selectExpr(
        "'T1' AS transaction_id", "'CUST_1' AS customer_id", "cast(t AS timestamp_ntz) AS txn_timestamp", "5D AS amount",
        "'credit' AS txn_type", "'x' AS description", "cast(r AS timestamp_ntz) AS received_at", "'f' AS source_file",
        "1L AS line_no")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, txns, folder, "p", 1_600_000_000)
    state = os.path.join(folder, "state")
    out = daily_spend.run(spark, common.landing_stream(spark, f"{folder}/p/_d=*/*.parquet", TRANSACTION_SCHEMA, 1), state)
    assert sorted((str(r.day), r.txn_rows, r.total_credit) for r in out.collect()) == [
        ("2025-01-01", 2, 10.0), ("2026-01-01", 1, 5.0)]
    assert spark.read.parquet(os.path.join(state, "late")).count() == 1
    assert [str(r.day) for r in daily_spend.final_windows(spark, state).collect()] == ["2025-01-01"]


def test_scoring_stream_scores_each_request_once(spark, sf_small):
    requests = tables.score_requests(spark, sf_small)
    coefficients = tables.model_coefficients(spark, sf_small)
    folder, landing, land_rest = _two_phase(spark, requests, "2025-05-31")
    files = f"{landing}/*/_d=*/*.parquet"
    state = os.path.join(folder, "state")
    stream_scoring.run(spark, common.landing_stream(spark, files, SCORE_REQUEST_SCHEMA, 4), coefficients, state)
    land_rest()
    # Running again with nothing new must not add or repeat any request.
    stream_scoring.run(spark, common.landing_stream(spark, files, SCORE_REQUEST_SCHEMA, 4), coefficients, state)
    out = stream_scoring.run(spark, common.landing_stream(spark, files, SCORE_REQUEST_SCHEMA, 4), coefficients, state)
    valid = scoring.validate_requests(requests).filter("valid").count()
    assert out.count() == valid
    assert out.select("request_id").distinct().count() == valid
    rejects = spark.read.parquet(os.path.join(state, "rejects"))
    assert rejects.count() + valid == requests.count()
