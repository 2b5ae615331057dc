"""Each job against a DuckDB statement of its result, on the 0.01 scale tables."""

import pytest

from ledgerlens import queries as q
from ledgerlens.operators import features
from tests.compare import assert_same


def test_text_assembly_across_line_blocks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(features, "LINE_BLOCK", 2)
    assert_same(q.customer_word_flags(spark, odd_dir), odd_dir, features.CUSTOMER_WORD_FLAGS_SQL, key=["customer_id"])
