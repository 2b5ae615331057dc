"""Curated tables and incremental state: replays, batching and restarts agree."""

import math
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features
from ledgerlens.plans import incremental
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import tables


def _state(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[key]))


def _expected_curated(txns):
    best = {}
    for r in txns.collect():
        if r.transaction_id is None:
            continue
        k = (r.received_at, r.source_file, r.line_no)
        if r.transaction_id not in best or k > best[r.transaction_id][0]:
            amount = None if r.amount is None or math.isnan(r.amount) else r.amount
            best[r.transaction_id] = (k, (r.transaction_id, r.customer_id, r.txn_timestamp, amount, r.txn_type,
                                          r.description, r.received_at, r.source_file, r.line_no))
    return sorted((v[1] for v in best.values()), key=lambda r: r[0])


def _first_files(txns, n):
    names = [r[0] for r in txns.select("source_file").distinct().orderBy("source_file").collect()]
    return txns.filter(F.col("source_file").isin(*names[:n]))


def _close_features(got, want):
    g = {r.customer_id: r for r in got.collect()}
    w = {r.customer_id: r for r in want.collect()}
    assert g.keys() == w.keys()
    for k, a in w.items():
        b = g[k]
        assert a.num_transactions == b.num_transactions
        for c in ("avg_transaction_amount", "total_debit", "total_credit", "balance_change",
                  "debit_credit_amount_ratio"):
            if a[c] is None:
                assert b[c] is None
            else:
                assert math.isclose(a[c], b[c], rel_tol=1e-9, abs_tol=1e-9), (k, c, a[c], b[c])
        assert abs(a.std_dev_amount - b.std_dev_amount) <= 1e-6 * max(1.0, abs(a.std_dev_amount)), k


def test_incremental_features_resume_and_match_one_pass(spark, sf_small):
    # Every row arrives on the first day of its month, so few commits cover the whole table.
    txns = tables.transactions(spark, sf_small)
    kind = txns.schema["received_at"].dataType
    txns = txns.withColumn("received_at", F.date_trunc("month", "received_at").cast(kind))
    state = _state(spark, "inc")
    days = sorted(r[0] for r in txns.select(F.to_date("received_at")).distinct().collect() if r[0])
    early = days[len(days) // 2]
    first = incremental.apply_arrival_days(spark, txns, state, until=early)
    assert incremental.newest_committed_day(spark, state) == early
    _close_features(first, features.numeric_features(txns.filter(F.to_date("received_at") <= F.lit(early))))
    done = incremental.apply_arrival_days(spark, txns, state)
    _close_features(done, features.numeric_features(txns))
    again = incremental.apply_arrival_days(spark, txns, state)
    _close_features(again, done)


def test_a_day_stores_only_the_customers_that_it_changes(spark):
    txns = spark.sql("""SELECT concat('T', id) AS transaction_id, concat('CUST_', id % 5) AS customer_id, CAST(id AS DOUBLE) AS amount, 'x' AS description,
        CAST(if(id < 5, '2025-01-01', '2025-01-02') AS TIMESTAMP_NTZ) AS received_at FROM range(7)""")
    state = _state(spark, "changed")
    first = txns.filter("transaction_id < 'T5'")
    incremental.apply_arrival_days(spark, first, state)
    _close_features(incremental.apply_arrival_days(spark, txns, state), features.numeric_features(txns))
    stored = spark.read.parquet(f"{state}/state").groupBy("day").count().orderBy("day").collect()
    assert [r["count"] for r in stored] == [5, 2]
