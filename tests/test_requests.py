"""Request bodies with odd endings and names, and record files; all bodies are made up for the tests."""

import datetime
import json
import uuid

from ledgerlens.operators import request_schema, scoring, words
from ledgerlens.plans import scoring_jobs
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import tables

RECORD = {"customer_id": "C1", "txn_count": 2, "total_debit": -5, "total_credit": 7.5, "avg_amount": "1.25"}


def _requests(spark, bodies, variant="keyed"):
    at = datetime.datetime(2025, 5, 1)
    return spark.createDataFrame([(i, at + datetime.timedelta(days=i), variant, b) for i, b in enumerate(bodies)],
                                 "request_id long, received_at timestamp_ntz, variant string, body string")


def test_only_one_whole_object_is_a_body(spark):
    good = json.dumps(RECORD)
    bodies = [good, f" \n{good}\t", good + ",0]", good + ",0] more", good + ',"x"]', good + "{}", f"[{good}]", "", "null", good[:-1]]
    reasons = {r.request_id: r.reason for r in scoring.validate_requests(_requests(spark, bodies)).collect()}
    assert reasons == {i: None if i < 2 else "bad_json" for i in range(len(bodies))}


def test_flags_may_be_integers_in_strings(spark):
    flags = ["1", "1.0", " 1", "1.5", "one", 1.0, True, 7, None]
    rows = {r.request_id: r for r in scoring.validate_requests(_requests(spark, [json.dumps(RECORD | {"kw_rent": f}) for f in flags])).collect()}
    assert [rows[i].kw_rent for i in range(len(flags))] == [1, 1, None, None, None, 1, 1, 7, None]
    assert rows[8].reason == "invalid:kw_rent"


def test_the_last_of_repeated_names_counts(spark):
    body = json.dumps(RECORD)[:-1] + ', "txn_count": 9}'
    assert scoring.validate_requests(_requests(spark, [body])).first().txn_count == 9


def test_schema_report_counts_names_and_types_as_written(spark):
    bodies = ['{"a": 1, "A": "1", "a b": null, "x": {"a": 2}}', '{"a": 1.0, "a\\u0020b": [1]}', '{"a": 5, "a": true}', "{}", "{", "[1]"]
    rows = {(r.field, r.type): r for r in request_schema.request_schema_report(_requests(spark, bodies)).collect()}
    assert {k: (r.requests, r.share) for k, r in rows.items()} == {
        ("a", "number"): (2, 0.5), ("a", "boolean"): (1, 0.25), ("A", "string"): (1, 0.25), ("a b", "null"): (1, 0.25),
        ("a b", "array"): (1, 0.25), ("x", "object"): (1, 0.25)}
    number = rows["a", "number"]
    assert (number.first_received.day, number.last_received.day) == (1, 2)


def test_record_files_are_scored_line_by_line(spark, sf_small):
    folder = f"{checkpoint_root(spark)}/tests/records/{uuid.uuid4().hex}"
    good, shuffled = json.dumps(RECORD), json.dumps(dict(reversed(RECORD.items())), indent=None)
    for name, lines in {"keyed": [good, good, "oops", shuffled], "plain": [good, good + " trailing"]}.items():
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{folder}/{name}")
    coefficients = tables.model_coefficients(spark, sf_small)
    rows = scoring_jobs.run_record_file_scoring(spark, f"{folder}/keyed", f"{folder}/plain", coefficients, f"{folder}/out").collect()
    assert sorted((r.variant, r.customer_id) for r in rows) == sorted([("keyed", "C1")] * 3 + [("plain", None)], key=str)
    keyed, plain = ({r.probability for r in rows if r.variant == v} for v in ("keyed", "plain"))
    assert len(keyed) == 1 and round(plain.pop(), 4) == keyed.pop()
    rejects = spark.read.parquet(f"{folder}/out/rejects").collect()
    assert sorted((r.line_no, r.reason) for r in rejects) == [(2, "bad_json"), (3, "bad_json")]


def test_word_default_rates_count_customers_once(spark):
    txn = "transaction_id string, customer_id string, amount double, description string"
    rows = [("1", "a", -2.0, "Rent rent!"), ("1", "a", -2.0, "Rent rent!"), ("2", "a", float("nan"), "RENT"), ("3", "b", 5.0, "rent x"),
            ("4", "c", -9.0, "rent"), ("5", None, -9.0, "rent"), ("6", "b", -1.0, None), ("7", "b", -1.0, "123")]
    outcomes = [("a", 1, "f", 1), ("a", 0, "f", 2), ("b", 0, "f", 3), ("c", None, "f", 4)]
    got = words.word_default_rates(spark.createDataFrame(rows, txn), spark.createDataFrame(
        outcomes, "customer_id string, defaulted_within_90d int, source_file string, line_no long")).collect()
    assert {r.word: tuple(r[1:]) for r in got} == {"rent": (2, 0.5, -4.0), "x": (1, 0.0, 0.0)}
