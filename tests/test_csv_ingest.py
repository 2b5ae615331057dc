"""Parsing uploaded CSV lines: quoting, missing values, junk values and malformed lines."""

import datetime

from ledgerlens.sources import csv_lines

HEADER = "﻿transaction_id,customer_id,txn_timestamp,amount,txn_type,description\r"
# Made-up upload lines covering each defect once.
LINES = [
    HEADER,
    'T1,CUST_1,2025-01-02T03:04:05,12.50,credit,"SHOP, LTD ""X"""\r',
    "T2,CUST_2,2025-01-02 03:04:05,-1e2,debit,plain text \r",
    "T3,NA,2025-02-30T00:00:00,12,50,credit,too many\r",
    "T4,CUST_4,12/01/2025 08:52,£45.00,debit,N/A\r",
    "\r",
    "T5,CUST_5,2025-01-02T03:04:05,abc,debit,\r",
    "T6,CUST_6,2025-01-02T03:04:05,1 234.00\r",
    'T7,NULL,2025-13-01T00:00:00,"-3.5",credit,""\r',
    "T1,CUST_1,2025-01-02T03:04:05,12.50,credit,\"SHOP, LTD \"\"X\"\"\"\r",
]


def _lines(spark, rows, name="txn_manual_1.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(rows)],
                                 "file_name string, line_no long, line string")


def test_transaction_lines(spark):
    typed, quarantine, failures = csv_lines.transactions_from_lines(_lines(spark, LINES))
    got = {r.line_no: r for r in typed.collect()}
    assert sorted(got) == [2, 3, 5, 7, 9, 10]
    assert got[2].description == 'SHOP, LTD "X"' and got[2].amount == 12.5
    assert got[2].txn_timestamp == datetime.datetime(2025, 1, 2, 3, 4, 5)
    assert got[3].amount == -100.0 and got[3].description == "plain text " and got[3].txn_timestamp is not None
    assert got[5].amount is None and got[5].txn_timestamp is None and got[5].description is None
    assert got[7].amount is None and got[7].description is None
    assert got[9].customer_id is None and got[9].txn_timestamp is None and got[9].amount == -3.5
    assert got[9].description is None
    assert got[10] == got[2].__class__(*[v if k != "line_no" else 10 for k, v in got[2].asDict().items()])
    assert sorted(r.line_no for r in quarantine.collect()) == [4, 8]
    fails = {r.column_name: r.failed for r in failures.collect()}
    assert fails == {"txn_timestamp": 2, "amount": 2}


def test_outcome_lines(spark):
    # Made-up outcome upload lines.
    rows = ["﻿customer_id,defaulted_within_90d\r", "CUST_1,1\r", "CUST_2,NaN\r", "CUST_3,\r",
            " CUST_4,0\r", "CUST_5,1,extra\r", "CUST_6,yes\r", "\r"]
    typed, quarantine, failures = csv_lines.outcomes_from_lines(_lines(spark, rows, "outcomes_manual_1.csv"))
    got = {r.line_no: (r.customer_id, r.defaulted_within_90d) for r in typed.collect()}
    assert got == {2: ("CUST_1", 1), 3: ("CUST_2", None), 4: ("CUST_3", None), 5: (" CUST_4", 0), 7: ("CUST_6", None)}
    assert [r.line_no for r in quarantine.collect()] == [6]
    assert {r.column_name: r.failed for r in failures.collect()} == {"defaulted_within_90d": 1}


def test_other_files_are_ignored(spark):
    typed, _, _ = csv_lines.outcomes_from_lines(_lines(spark, LINES))
    assert typed.count() == 0


def test_fields_split_at_commas_outside_quotes(spark):
    from pyspark.sql import functions as F
    from ledgerlens.sources import csv_lines

    long = '"' + "x" * 100_000 + '"'
    lines = {",a": ["", "a"], 'a "q,r" b,c': ['a "q,r" b', "c"], f"{long},e": [long, "e"], ",": ["", ""], '"a""b",': ['"a""b"', ""]}
    rows = spark.createDataFrame([(k,) for k in lines], "l string").select("l", csv_lines.split_fields(F.col("l")).alias("f"))
    assert {r.l: r.f for r in rows.collect()} == lines


def test_a_long_quoted_field_loses_its_quotes(spark):
    text = 'say ""hi"", ' * 90_000
    typed, _, _ = csv_lines.transactions_from_lines(_lines(spark, [HEADER, f'T1,C1,2025-01-02T03:04:05,1,credit,"{text}"\r']))
    assert typed.first().description == text.replace('""', '"')


def test_values_with_line_breaks_survive_a_csv_round_trip(spark):
    import uuid
    from ledgerlens.session import checkpoint_root
    from ledgerlens.sources import sinks

    rows = [("C\n1", "a\r\nb"), ("C2", ' "q", '), ("C3", None), ("C4", "")]
    df = spark.createDataFrame(rows, "customer_id string, t string")
    path = f"{checkpoint_root(spark)}/tests/csv/{uuid.uuid4().hex}"
    stored = sinks.write_csv_and_parquet(df, path, sort_by=["customer_id"])
    assert sorted(tuple(r) for r in stored.collect()) == sorted(rows)
    assert sorted(tuple(r) for r in sinks.read_csv(spark, path, df.schema).collect()) == sorted(rows)
