"""Running totals in a global order without moving all rows into one partition.

Rows are cut into buckets of roughly equal size by approximate percentiles of
the leading order column; ties of that column always share a bucket, so the
bucket order agrees with the row order.  Totals per bucket form a table with
at most ``n_buckets`` rows whose running sums give each bucket's offset; inside
a bucket a window partitioned by the bucket adds the local running sum.
"""

import math

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_BUCKETS = 256


def bucket_of(value, splits) -> "F.Column":
    """Number of ``splits`` (sorted) strictly below ``value``, as a binary search of CASEs."""
    def search(lo, hi):
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value > F.lit(splits[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))
    return search(0, len(splits))


def with_prefix_totals(df: DataFrame, order_cols, sum_cols, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``<c>_before`` for each ``c`` in ``sum_cols``: the sum of ``c`` over rows
    strictly before the row in ascending ``order_cols`` (which must be unique)."""
    lead = order_cols[0]
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    # At most n_buckets - 1 split points come back to the driver.
    splits = sorted(set(df.agg(F.percentile_approx(lead, fractions, 10000).alias("s")).first()["s"] or []))
    bucketed = df.withColumn("_b", bucket_of(F.col(lead), splits))
    totals = bucketed.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before_bucket = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{c}").over(before_bucket), F.lit(0)).alias(f"_o_{c}")
                                    for c in sum_cols])
    before_row = Window.partitionBy("_b").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.select("*", *[F.coalesce(F.sum(c).over(before_row), F.lit(0)).alias(f"_l_{c}")
                                   for c in sum_cols])
    # ``offsets`` has at most n_buckets rows, so broadcasting it is bounded.
    joined = local.join(F.broadcast(offsets), "_b")
    return joined.select(*df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}_before")
                                        for c in sum_cols])


def order_statistics(values: DataFrame, col: str, ranks, lo: float, hi: float, weight: str = None, buckets: int = 1000) -> dict:
    """The values at the given 0-based ``ranks`` of the sorted ``col`` (no nulls or NaN), which spans ``lo`` to ``hi``.

    Counts the values in equal-width buckets, then again inside each bucket that
    holds a wanted rank, until its values are all equal.  Each pass aggregates
    before the shuffle and returns at most ``buckets`` + 2 rows per wanted rank,
    so no task's share and no result grows with the table.  ``weight`` names a
    column that says how often a value occurs."""
    found, v = {}, F.col(col)
    spans = {(lo, hi): (0, sorted(set(ranks)))}        # of each range: values before it, and the ranks in it
    while spans:
        inside, bucket = None, None
        for i, (a, b) in enumerate(spans):
            # Both ends are buckets of their own, so that a range always gets narrower.
            place = F.least(F.greatest(F.floor((v - F.lit(a)) / F.lit(b / buckets - a / buckets)), F.lit(0)), F.lit(buckets - 1)) + 1
            place = F.when(v == a, 0).when(v == b, buckets + 1).otherwise(F.coalesce(place, F.lit(1)))
            here = v.between(a, b)
            inside = F.when(here, i) if inside is None else inside.when(here, i)
            bucket = F.when(here, place) if bucket is None else bucket.when(here, place)
        rows = values.select(v, F.lit(1).alias("_w") if weight is None else F.col(weight).alias("_w"), inside.alias("i"), bucket.alias("b"))
        counted = rows.filter("i IS NOT NULL").groupBy("i", "b").agg(
            F.sum("_w").alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).orderBy("i", "b").collect()
        narrower = {}
        for i, (before, wanted) in enumerate(spans.values()):
            for r in (r for r in counted if r.i == i):
                here = [k for k in wanted if before <= k < before + r.n]
                if r.lo == r.hi:
                    found.update(dict.fromkeys(here, r.lo))
                elif here:
                    narrower[r.lo, r.hi] = (before, here)
                before += r.n
        spans = narrower
    return found


def exact_quantiles(values: DataFrame, col: str, probabilities, weight: str = None) -> list:
    """Exact quantiles of ``col`` (no nulls or NaN), or nulls without values.

    The p-quantile of n sorted values v0..v(n-1) sits at position p(n-1) and
    interpolates linearly between its two neighbours."""
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    st = values.agg(total.alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if not st.n:
        return [None] * len(probabilities)
    positions = [p * (st.n - 1) for p in probabilities]
    at = order_statistics(values, col, [k for x in positions for k in (math.floor(x), math.ceil(x))], st.lo, st.hi, weight)

    def between(x):
        low, high = at[math.floor(x)], at[math.ceil(x)]
        return low if low == high else (math.ceil(x) - x) * low + (x - math.floor(x)) * high

    return [float(between(x)) for x in positions]


def store_numbered(df: DataFrame, order_cols, path: str) -> DataFrame:
    """``df`` stored at ``path`` and read back with ``position``: each row's 0-based place in the order of ``order_cols``.

    Rows are dealt to tasks by ranges of all ``order_cols``, so rows that tie on
    the first ones are spread too.  Only the row count of each task is ordered as
    a whole.  Storing fixes the tasks' rows before they are counted."""
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .select("*", F.spark_partition_id().alias("_task"), in_task.alias("_row")))
    placed.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.schema(placed.schema).parquet(path)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per task of the sort.
    return stored.join(F.broadcast(tasks), "_task").select(*df.columns, (F.col("_before") + F.col("_row")).alias("position"))
