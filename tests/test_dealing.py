"""Large tables are dealt to many tasks before whole rows, payments or words are grouped."""

from ledgerlens.operators import quality, regular_payments, words
from ledgerlens.operators.dealing import PARTS, dealt


def _txns(spark):
    return spark.sql("""SELECT 'T1' AS transaction_id, 'CUST_1' AS customer_id, make_timestamp_ntz(2025, 1 + id % 3, 1, 0, 0, 0) AS txn_timestamp,
        -5D AS amount, 'Rent 12' AS description, 'f' AS source_file, id % 3 AS line_no FROM range(0, 12, 1, 4)""")


def _dealt(df):
    return f", {PARTS}), REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_one_key_go_to_several_tasks_and_none_is_lost(spark):
    parts = [len(p) for p in dealt(_txns(spark), "customer_id").rdd.glom().collect()]
    assert len(parts) == PARTS and sum(parts) == 12 and max(parts) < 12


def test_surplus_copies_are_counted_across_tasks(spark):
    got = quality.surplus_rows(_txns(spark))
    assert got.first()[0] == 9 and _dealt(got)


def test_payments_are_found_across_tasks(spark):
    got = regular_payments.regular_payments(_txns(spark))
    assert [(r.payee, r.payments, r.total_amount) for r in got.collect()] == [("rent", 3, -15.0)] and _dealt(got)


def test_words_are_added_up_across_tasks(spark):
    got = words.customer_words(_txns(spark))
    assert [tuple(r) for r in got.collect()] == [("CUST_1", "rent", -60.0)] and _dealt(got)
