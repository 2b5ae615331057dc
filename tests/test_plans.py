"""Physical plans: one scan of the transactions, no Python evaluation, no global windows on rows."""

from ledgerlens import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _window_partitions(df):
    """Partition specs of the Window operators in the executed plan, as text."""
    specs = []
    for line in _plan(df).splitlines():
        if "Window [" in line:
            # "Window [exprs], [partition], [order]"; without a partition the
            # second list is the ordering.
            parts = line.split("], [")
            specs.append(parts[1] if len(parts) > 1 else "")
    return specs


def test_windows_over_rows_are_partitioned(spark, sf_small):
    rolling = _window_partitions(q.rolling_30d_customer_features(spark, sf_small))
    assert rolling and all(s.startswith("customer_id") for s in rolling)
    preview = _window_partitions(q.outlier_preview(spark, sf_small))
    assert preview and all(s.startswith("side") for s in preview)
    gaps = _window_partitions(q.transaction_id_gaps(spark, sf_small))
    # One window per id bucket over the distinct ids, one over the per-bucket
    # minima and maxima (one row per bucket).
    assert len(gaps) == 2
    assert sum(1 for s in gaps if s.startswith("b#") and "ASC" not in s) == 1
