"""As-of operators and the jobs on them, against brute force and reference SQL."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens import queries
from ledgerlens.operators import asof
from ledgerlens.plans import point_in_time
from ledgerlens.sources import tables
from tests.compare import assert_same

START = datetime.datetime(2025, 3, 1)


def _events(rng, n, with_null=True):
    """Made-up (customer, time, number) rows; one customer has most of them and times repeat."""
    return [(rng.choice(["a", "a", "a", "b", None if with_null else "b"]),
             rng.choice([START + datetime.timedelta(hours=6 * rng.randrange(30)), None if with_null else START]), i) for i in range(n)]


def _frames(spark, seed):
    rng = random.Random(seed)
    events, facts = _events(rng, 80), _events(rng, 120)
    frame = lambda rows: spark.createDataFrame(rows, "customer_id string, at timestamp_ntz, n long")
    known = [f for f in facts if f[0] and f[1]]
    return frame(events), frame(facts + facts[:30]), [e for e in events if e[0] and e[1]], known, known + [f for f in facts[:30] if f[0] and f[1]]


def test_totals_before_count_only_earlier_rows(spark):
    events, facts, left, _, right = _frames(spark, 1)
    got = sorted(tuple(r) for r in asof.totals_before(events, facts, "at", "at", {"total": F.col("n"), "rows": F.lit(1)}).collect())
    want = sorted((c, t, n, sum(m for k, s, m in right if k == c and s < t), sum(k == c and s < t for k, s, _ in right)) for c, t, n in left)
    assert got == want


def test_next_after_finds_the_first_later_row_and_repeats_nothing(spark):
    events, facts, left, right, _ = _frames(spark, 2)
    got = sorted((tuple(r) for r in asof.next_after(events, facts, "at", "at", F.col("n"), ("n",)).collect()), key=str)
    later = lambda c, t: min(((s, m) for k, s, m in right if k == c and s > t), default=(None, None))[1]
    assert got == sorted(((c, t, n, later(c, t)) for c, t, n in left), key=str)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir", "sf_medium"])
def test_point_in_time_jobs_match_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(queries.point_in_time_training_set(spark, d), d, point_in_time.POINT_IN_TIME_TRAINING_SET_SQL, key=["customer_id"], rel=1e-6, abs_tol=1e-3)
    assert_same(queries.served_score_accuracy(spark, d), d, point_in_time.SERVED_SCORE_ACCURACY_SQL, key=["day"])


def test_later_transactions_never_change_a_row(spark, odd_dir):
    txns, outs = tables.transactions(spark, odd_dir), tables.outcomes(spark, odd_dir)
    before = {r.customer_id: r for r in point_in_time.point_in_time_training_set(txns, outs).collect()}
    cutoffs = spark.createDataFrame([(r.customer_id, r.cutoff) for r in before.values()], "customer_id string, cutoff timestamp_ntz")
    changed = txns.join(cutoffs, "customer_id").filter("received_at >= cutoff").withColumn("amount", F.lit(1e9)).select(*txns.columns)
    late = cutoffs.join(txns.drop("received_at"), "customer_id").withColumn("received_at", F.col("cutoff")).select(*txns.columns)
    kept = txns.join(cutoffs, "customer_id").filter("received_at < cutoff").select(*txns.columns)
    after = {r.customer_id: r for r in point_in_time.point_in_time_training_set(kept.unionByName(changed).unionByName(late), outs).collect()}
    assert before and after.keys() == before.keys()
    for customer, row in before.items():
        assert row[1:3] == after[customer][1:3] and row[9:] == after[customer][9:]
        assert abs(row.total_debit - after[customer].total_debit) < 1e-6
