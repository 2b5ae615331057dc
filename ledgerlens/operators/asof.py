"""Joining events of two tables by customer and time.

``totals_before`` sums what happened before each event, ``next_after`` finds
the next thing that happened after it.  Both take one output row per event and
never build pairs.  The rows of a key are cut into days: a window orders the
rows of one key and day, and one row per key and day carries the totals, or the
first row, of the other days.  So a key that holds a large share of all rows is
spread over its days.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

EVENT, DAY = "_event", "_day"


def _both(events: DataFrame, facts: DataFrame, key: str, at: str, facts_at: str, values: dict) -> DataFrame:
    """Events (their columns in one struct) and facts (their values) as rows of one table, with their day."""
    left = events.select(key, F.col(at).alias("_at"), F.struct("*").alias(EVENT))
    right = facts.select(key, F.col(facts_at).alias("_at"), *[v.alias(n) for n, v in values.items()])
    rows = left.unionByName(right, allowMissingColumns=True).withColumn(DAY, F.to_date("_at"))
    return rows.filter(F.col(key).isNotNull() & F.col("_at").isNotNull())


def totals_before(events: DataFrame, facts: DataFrame, at: str, facts_at: str, sums: dict[str, Column],
                  key: str = "customer_id") -> DataFrame:
    """Every event with the sums over the facts of its key at a time strictly before the event's.

    ``sums`` names columns over ``facts``; nulls add nothing, and an event
    without earlier facts gets 0.  Events without key or time are left out."""
    rows = _both(events, facts, key, at, facts_at, sums)
    # Of equal times the events come first, so that they see only what was before.
    so_far = (Window.partitionBy(key, DAY).orderBy("_at", F.col(EVENT).isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = rows.select(key, DAY, EVENT, *[F.sum(n).over(so_far).alias(n) for n in sums]).filter(F.col(EVENT).isNotNull())
    earlier = Window.partitionBy(key).orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, DAY).agg(*[F.sum(n).alias(n) for n in sums])
    before = days.select(key, DAY, *[F.sum(n).over(earlier).alias(f"_{n}") for n in sums])
    total = [(F.coalesce(n, F.lit(0)) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in sums]
    return same_day.join(before, [key, DAY]).select(f"{EVENT}.*", *total)


def next_after(events: DataFrame, facts: DataFrame, at: str, facts_at: str, value: Column, ties: tuple,
               name: str = "next", key: str = "customer_id") -> DataFrame:
    """Every event with ``value`` of the first fact of its key at a time strictly after the event's.

    Of facts at one time the one with the smallest ``ties`` counts.  ``value``
    must not be null; an event without later facts gets null.  Repeated facts
    do not repeat events.  Events without key or time are left out."""
    rows = _both(events, facts, key, at, facts_at, {"_value": value, "_ties": F.struct(*ties)})
    # From the end of the day backwards; of equal times the events come first and the smallest ties last.
    latest_first = (Window.partitionBy(key, DAY).orderBy(F.desc("_at"), F.col(EVENT).isNull(), F.desc("_ties"))
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = (rows.select(key, DAY, EVENT, F.last("_value", ignorenulls=True).over(latest_first).alias("_same_day"))
                .filter(F.col(EVENT).isNotNull()))
    first = F.min_by("_value", F.when(F.col(EVENT).isNull(), F.struct("_at", "_ties")))
    later = Window.partitionBy(key).orderBy(F.desc(DAY)).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, DAY).agg(first.alias("_first"))
    following = days.select(key, DAY, F.last("_first", ignorenulls=True).over(later).alias("_later"))
    return same_day.join(following, [key, DAY]).select(f"{EVENT}.*", F.coalesce("_same_day", "_later").alias(name))
