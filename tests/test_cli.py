"""The command line runs a job over a data folder and writes its result."""

import os
import tempfile

from ledgerlens.__main__ import main


def test_runs_a_job_and_writes_csv(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "label_coverage")
    assert main(["label_coverage", sf_small, out, "--format", "csv"]) == 0
    rows = spark.read.option("header", True).csv(out).collect()
    assert sorted(r.category for r in rows) == ["both", "outcomes_only", "transactions_only"]
