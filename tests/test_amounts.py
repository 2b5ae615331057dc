"""Totals and means count every amount, however large or small."""

import pytest

from ledgerlens.operators import features
from ledgerlens.plans import incremental


def _txns(spark, amounts):
    return spark.createDataFrame([("CUST_1", f"T{i}", a, None) for i, a in enumerate(amounts)],
                                 "customer_id string, transaction_id string, amount double, description string")


@pytest.mark.parametrize("amounts,credit", [([1e16, 10.0], 1e16 + 10), ([8e15] * 12, 9.6e16), ([0.004] * 1000, 4.0)])
def test_every_amount_counts(spark, amounts, credit):
    txns = _txns(spark, amounts)
    for row in (features.numeric_features(txns).first(),
                incremental.features_from_state(incremental.partial_state(txns)).first()):
        assert row.total_credit == pytest.approx(credit)
        assert row.avg_transaction_amount == pytest.approx(credit / len(amounts))


def test_merged_states_keep_small_deviations_of_large_amounts(spark):
    parts = [_txns(spark, [1e9, 1e9 + 1]), _txns(spark, [1e9 + 2])]
    merged = incremental.merge_states(*[incremental.partial_state(p) for p in parts])
    assert incremental.features_from_state(merged).first().std_dev_amount == pytest.approx(1.0, abs=1e-6)
