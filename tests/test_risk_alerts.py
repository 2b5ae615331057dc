"""Alerts day by day, across stops and in one go."""

import datetime
import uuid

import pytest

from ledgerlens.operators import scoring
from ledgerlens.plans import risk_alerts
from ledgerlens.schemas import MODEL_SCHEMA, MODEL_TERMS, TRANSACTION_SCHEMA
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import sinks

# Made-up customers.  The model below calls those with a negative mean amount likely defaulters.
AMOUNTS = [("a", 1, -5.0), ("a", 2, -1.0), ("a", 3, 50.0), ("a", 5, -90.0), ("a", 5, None), ("b", 1, None), ("b", 2, 4.0), ("b", 4, -9.0),
           ("c", 4, float("nan")), (None, 1, -7.0), ("d", 6, -1.0), ("d", 6, -1.0)]
ALERTS = {("a", 1), ("a", 5), ("b", 4), ("d", 6)}


@pytest.fixture
def folder(spark):
    return f"{checkpoint_root(spark)}/tests/alerts/{uuid.uuid4().hex}"


@pytest.fixture
def txns(spark):
    day = lambda d: datetime.datetime(2025, 3, d, 12)
    return spark.createDataFrame([(f"T{i}", c, day(1), x, None, "rent", day(d), "f", i) for i, (c, d, x) in enumerate(AMOUNTS)], TRANSACTION_SCHEMA)


@pytest.fixture
def model(spark):
    weights = {"avg_amount": -1.0}
    return spark.createDataFrame([("v", t, weights.get(t, 0.0), "active", datetime.datetime(2025, 1, 1)) for t in MODEL_TERMS], MODEL_SCHEMA)


def _days(alerts):
    rows = [(r.customer_id, r.day.day) for r in alerts.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_an_alert_is_a_change_to_likely_defaulter(spark, txns, model, folder):
    alerts = risk_alerts.raise_alerts(spark, txns, model, folder)
    assert _days(alerts) == ALERTS
    before = {(r.customer_id, r.day.day): r.previous_probability for r in alerts.collect()}
    # b had a mean of 4 before, a one of 44 / 3.
    assert before == {("a", 1): None, ("a", 5): 0.0, ("b", 4): 0.018, ("d", 6): None}


@pytest.mark.parametrize("stops_at", [1, 3, 5])
def test_a_stop_neither_loses_nor_repeats_alerts(spark, txns, model, folder, monkeypatch, stops_at):
    real, calls = sinks.write_parquet, []

    def stops(df, path, **kwargs):
        calls.append(path)
        if len(calls) > stops_at:
            raise KeyboardInterrupt
        real(df, path, **kwargs)

    monkeypatch.setattr(sinks, "write_parquet", stops)
    with pytest.raises(KeyboardInterrupt):
        risk_alerts.raise_alerts(spark, txns, model, folder)
    monkeypatch.undo()
    for _ in range(2):
        assert _days(risk_alerts.raise_alerts(spark, txns, model, folder)) == ALERTS


def test_one_day_at_a_time_gives_the_same_alerts(spark, txns, model, folder):
    for day in range(1, 7):
        alerts = risk_alerts.raise_alerts(spark, txns, model, folder, until=datetime.date(2025, 3, day), snapshot_after=2)
        assert _days(alerts) == {(c, d) for c, d in ALERTS if d <= day}


def test_no_transactions_and_no_model(spark, txns, model, folder):
    assert risk_alerts.raise_alerts(spark, txns.limit(0), model, folder).count() == 0
    with pytest.raises(scoring.ModelError):
        risk_alerts.raise_alerts(spark, txns, model.filter("term <> 'intercept'"), folder)
