"""Weighted thresholds by histograms that are refined only where a budget runs out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.staging import staged

PLACE_BITS = 60
#: Bits that one refinement adds; a group has at most 2 ** STEP_BITS buckets at a time.
STEP_BITS = 12


def spend(rows: DataFrame, budgets: DataFrame, slack: float = 0.0) -> DataFrame:
    """Per group, ``below``: rows with a smaller place fit the group's budget; ``left`` is what they leave of it.

    ``rows`` has grp, place (PLACE_BITS bits) and size; ``budgets`` has grp and
    left.  Sizes are summed per group and bucket of places, before any shuffle
    within each task.  The bucket in which the budget runs out is split again,
    until it holds a single row or no more than ``slack`` times the budget.  Rows
    of equal place stay on one side."""
    state = budgets.select("grp", F.col("left").cast("double").alias("left"), F.lit(0).cast("long").alias("prefix"),
                           (F.col("left") * slack).cast("double").alias("enough"))
    for shift in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        held = state.filter("left > 0").alias("s")
        buckets = (rows.alias("r").join(held, F.col("r.grp").eqNullSafe(F.col("s.grp"))
                                        & (F.shiftright("r.place", shift + STEP_BITS) == F.col("s.prefix")))
                   .groupBy("s.grp", F.shiftright("r.place", shift).alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
        upto = F.sum("size").over(Window.partitionBy("grp").orderBy("bucket"))
        edge = (buckets.withColumn("upto", upto).alias("b")
                .join(state.select("grp", "left").alias("s"), F.col("b.grp").eqNullSafe(F.col("s.grp")))
                .groupBy("s.grp")
                .agg(F.min(F.when(F.col("upto") > F.col("left"), F.struct(
                    "bucket", (F.col("left") - F.col("upto") + F.col("size")).alias("left"), "size", "n"))).alias("e"),
                     (F.max("left") - F.max("upto")).alias("over")))
        # A budget that covers the whole bucket moves on to the next one.
        state = staged(state.alias("s").join(edge.alias("e"), F.col("s.grp").eqNullSafe(F.col("e.grp")), "left")
                       .select("s.grp", F.coalesce("e.e.left", "over", "left").alias("left"),
                               F.coalesce("e.e.bucket", F.shiftleft(F.col("prefix") + F.col("over").isNotNull()
                                                                    .cast("long"), STEP_BITS)).alias("prefix"),
                               "enough", (F.coalesce(F.col("e.e.n") > 1, F.lit(False))
                                          & (F.col("e.e.size") > F.col("enough"))).alias("open")), "thresholds")
        if not state.filter("open").limit(1).count():
            break
    return state.select("grp", F.shiftleft("prefix", shift).alias("below"), "left")


def fill(rows: DataFrame, spent: DataFrame) -> DataFrame:
    """``spent`` with ``last``: the place, among those not under ``below``, whose size comes nearest to what is left.

    Null when leaving the rest unspent is nearer."""
    miss = F.abs(F.col("size") - F.col("left"))
    last = (rows.alias("r").join(spent.filter("left > 0").alias("s"), F.col("r.grp").eqNullSafe(F.col("s.grp")))
            .filter((F.col("place") >= F.col("below")) & (miss < F.col("left")))
            .groupBy("s.grp").agg(F.min(F.struct(miss.alias("miss"), "place")).alias("last")))
    return (spent.alias("s").join(last.alias("l"), F.col("s.grp").eqNullSafe(F.col("l.grp")), "left")
            .select("s.grp", "below", F.col("last.place").alias("last")))


def within(place: Column) -> Column:
    """Whether a row falls on the near side of ``below`` and ``last``."""
    return (place < F.col("below")) | F.coalesce(place == F.col("last"), F.lit(False))
