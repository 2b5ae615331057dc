"""A ten-row sample through the CSV reader and the extended and baseline builders."""

import math
import os
import tempfile
from ledgerlens.sources import csv_files

# Ten sample transactions and five labels, as first delivered with the
# feature definitions: CRLF line ends and quoted descriptions.
SAMPLE_TRANSACTIONS = [
    "transaction_id,customer_id,txn_timestamp,amount,txn_type,description",
    'T00001,CUST_0001,2025-02-01T10:05:00,2500.00,credit,"ACME LTD PAYROLL FEB"',
    'T00002,CUST_0001,2025-02-02T12:15:00,-45.99,debit,"TESCO 1234 LONDON"',
    'T00003,CUST_0001,2025-02-04T08:05:00,-19.99,debit,"NETFLIX.COM"',
    'T00004,CUST_0002,2025-02-01T09:00:00,1800.00,credit,"ACME LTD PAYROLL FEB"',
    'T00005,CUST_0002,2025-02-03T18:05:00,-650.00,debit,"RENT FEB"',
    'T00006,CUST_0003,2025-02-02T13:00:00,1200.00,credit,"UPWORK PAYOUT"',
    'T00007,CUST_0003,2025-02-03T08:30:00,-300.00,debit,"AIRBNB HOST FEE"',
    'T00008,CUST_0004,2025-02-01T11:45:00,900.00,credit,"ACME LTD PAYROLL FEB"',
    'T00009,CUST_0004,2025-02-02T20:30:00,-400.00,debit,"RENT FEB"',
    'T00010,CUST_0005,2025-02-01T06:30:00,6500.00,credit,"BONUS PAYMENT"',
]
SAMPLE_LABELS = ["customer_id,defaulted_within_90d", "CUST_0001,0", "CUST_0002,1", "CUST_0003,0",
                 "CUST_0004,1", "CUST_0005,0"]

# The saved extended training set of the sample.
GOLDEN = [
    ("CUST_0001", 3, 811.34, -65.98, 2500.0, 2434.02, 0.02638144742103159, 1462.4802380545182, 0, 1, 1, 1, 0, 0),
    ("CUST_0002", 2, 575.0, -650.0, 1800.0, 1150.0, 0.3609106052193226, 1732.4116139070413, 1, 1, 0, 0, 0, 1),
    ("CUST_0003", 2, 450.0, -300.0, 1200.0, 900.0, 0.2497918401332223, 1060.6601717798212, 0, 1, 0, 0, 0, 0),
    ("CUST_0004", 2, 250.0, -400.0, 900.0, 500.0, 0.4439511653718091, 919.2388155425118, 1, 1, 0, 0, 0, 1),
    ("CUST_0005", 1, 6500.0, 0.0, 6500.0, 6500.0, 0.0, 0.0, 0, 0, 0, 0, 1, 0),
]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\r\n".join(lines))


def _inputs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "txns"))
    os.makedirs(os.path.join(folder, "labels"))
    _write(os.path.join(folder, "txns"), "transactions.csv", SAMPLE_TRANSACTIONS)
    _write(os.path.join(folder, "labels"), "labels.csv", SAMPLE_LABELS)
    txns, tq, _ = csv_files.read_transactions(spark, os.path.join(folder, "txns"))
    outs, oq, _ = csv_files.read_outcomes(spark, os.path.join(folder, "labels"))
    assert tq.count() == 0 and oq.count() == 0
    return txns, outs


def test_csv_reader_numbers_lines_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.csv", SAMPLE_TRANSACTIONS)
    lines = csv_files.numbered_lines(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(SAMPLE_TRANSACTIONS) + 1))
    # Lines keep their carriage return until they are parsed.
    assert [r.line.removesuffix("\r") for r in lines] == SAMPLE_TRANSACTIONS
