"""Evidence of words against a direct count, and what held-out labels may not change."""

import math
import random
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import vocabulary_model as vm
from ledgerlens.schemas import LABEL
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import tables


@pytest.fixture
def folder(spark):
    return f"{checkpoint_root(spark)}/tests/vocabulary/{uuid.uuid4().hex}"


@pytest.mark.parametrize("common", [1, 20, 10 ** 6])
def test_evidence_leaves_out_the_own_fold(spark, monkeypatch, common):
    """Whether a word is joined by broadcast or not makes no difference."""
    monkeypatch.setattr(vm, "COMMON_WORDS", common)
    rng = random.Random(5)
    people = {f"c{i}": (rng.randint(0, 1), rng.randint(0, vm.FOLDS)) for i in range(60)}
    words = {c: {"all"} | {f"w{rng.randint(0, 30)}" for _ in range(rng.randint(0, 6))} for c in people}
    pairs = spark.createDataFrame([(c, w, *people[c]) for c in people for w in words[c]], f"customer_id string, word string, {LABEL} int, fold int")
    rates = vm._rates(spark.createDataFrame([(c, *v) for c, v in people.items()], f"customer_id string, {LABEL} int, fold int"))
    got = {r.customer_id: r[vm.EVIDENCE] for r in vm.word_evidence(pairs, vm.word_table(pairs), rates, pairs.count()).collect()}
    assert got.keys() == people.keys()
    for c, (_, fold) in people.items():
        others = {o: y for o, (y, f) in people.items() if f < vm.FOLDS and f != fold}
        rate = (sum(others.values()) + 1) / (len(others) + 2)

        def evidence(word):
            labels = [y for o, y in others.items() if word in words[o]]
            odds = (sum(labels) + vm.PRIOR_CUSTOMERS * rate) / (len(labels) - sum(labels) + vm.PRIOR_CUSTOMERS * (1 - rate))
            return math.log(odds) - math.log(rate / (1 - rate))

        assert math.isclose(got[c], sum(map(evidence, words[c])) / len(words[c]), abs_tol=1e-9)


def test_held_out_labels_change_no_model(spark, folder, sf_small):
    txns, outs = tables.transactions(spark, sf_small), tables.outcomes(spark, sf_small)
    first = {r.customer_id: r for r in vm.compare_vocabulary(spark, txns, outs, folder).collect()}
    newest = [c for c, r in first.items() if r.held_out]
    assert len(newest) == len(first) // 5
    changed = outs.withColumn(LABEL, F.when(F.col("customer_id").isin(*newest), 1 - F.col(LABEL)).otherwise(F.col(LABEL)))
    for r in vm.compare_vocabulary(spark, txns, changed, folder).collect():
        for p in ("keyword_probability", "vocabulary_probability"):
            assert abs(r[p] - first[r.customer_id][p]) < 1e-6
    assert spark.read.parquet(f"{folder}/comparisons").count() == 2
    # The stored model has every word of the customers, those of one customer too.
    words = spark.read.parquet(f"{folder}/vocabulary_model/words/*")
    assert words.filter("customers = 1").count() > 0 and words.filter("evidence IS NULL").count() == 0


def test_no_outcomes(spark, folder, sf_small):
    txns, outs = tables.transactions(spark, sf_small), tables.outcomes(spark, sf_small)
    assert vm.compare_vocabulary(spark, txns, outs.limit(0), folder).count() == 0
