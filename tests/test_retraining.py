"""The model registry across stops, and the split of examples by time."""

import random
import uuid

import pytest

from ledgerlens.operators import ordering
from ledgerlens.plans import model_registry
from ledgerlens.schemas import LABEL, MODEL_TERMS
from ledgerlens.session import checkpoint_root


@pytest.fixture
def folder(spark):
    return f"{checkpoint_root(spark)}/tests/retraining/{uuid.uuid4().hex}"


def _model(spark, version, weight=0.0):
    return spark.createDataFrame([(version, t, weight) for t in MODEL_TERMS], "model_version string, term string, weight double").selectExpr(
        "*", "'staged' AS status", "TIMESTAMP_NTZ'2025-01-01' AS trained_at")


def _statuses(spark, folder):
    return {r.model_version: r.status for r in model_registry.models(spark, folder).select("model_version", "status").distinct().collect()}


def test_positions_follow_the_order_through_ties(spark, folder):
    rng = random.Random(3)
    rows = [(rng.choice([1, 1, 1, 2, None]), f"c{i:04}") for i in range(900)]
    rng.shuffle(rows)
    got = ordering.store_numbered(spark.createDataFrame(rows, "t int, c string").repartition(7), ["t", "c"], folder).collect()
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert [(r.t, r.c) for r in sorted(got, key=lambda r: r.position)] == want
    assert sorted(r.position for r in got) == list(range(900))
