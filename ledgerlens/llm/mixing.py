"""Mixing document sources to target weights.

Every source has a budget of words.  A document's place in its source is a hash
of its id and text, so choosing documents up to a budget means finding a hash
threshold.  Sizes are summed per source and hash bucket; only the bucket in
which the budget runs out is split again, until it holds one document.  No step
sorts documents, and a source of any size is summed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.thresholds import PLACE_BITS, fill, spend, within

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place(doc_id: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - PLACE_BITS)


def source_targets(sources: DataFrame, weights=(3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size) with the words the mix should take of each.

    Sources in code-point order, null last, weigh ``weights`` in turn and divide
    ``share`` times all sizes.  A target stops at ``most`` times its source's size
    and the others share the excess by weight.  With sources ordered by size per
    weight, those that stop come first, so one running sum finds the level."""
    order = Window.orderBy(F.col("source").asc_nulls_last())     # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    stop = F.col("source_size") * most
    levels = (sources.withColumn("weight", weight).withColumn("full_at", stop / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything) * share
                                    - F.coalesce(F.sum(stop).over(before), F.lit(0.0))) / F.sum("weight").over(rest)))
    level = F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                     F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything)
    return levels.select("source", "source_size",
                         F.least(stop, F.coalesce(F.col("weight") * level, stop)).alias("target"))


def copy_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``whole``, the copies every document gets; a document gets one more when
    its place is under ``below`` or is ``last``.

    ``sized`` has source, place and size of every document.  Documents with equal
    places, which are repeated rows, stand or fall together."""
    size = F.greatest("source_size", F.lit(1))
    budgets = targets.select(F.col("source").alias("grp"), F.floor(F.col("target") / size).alias("whole"),
                             (F.col("target") % size).alias("left"))
    rows = sized.withColumnRenamed("source", "grp")
    cuts = fill(rows, spend(rows, budgets))
    return (budgets.select("grp", "whole").alias("b").join(cuts.alias("c"), F.col("b.grp").eqNullSafe(F.col("c.grp")))
            .select(F.col("b.grp").alias("source"), "whole", "below", "last"))


def _plan(sized: DataFrame, weights, share: float, most: float) -> tuple[DataFrame, DataFrame]:
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(totals, weights, share, most), "mixing_targets")
    return targets, staged(copy_thresholds(sized, targets), "mixing_thresholds")


def mix(docs: DataFrame, weights=(3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words that the mix takes of it.

    A null text has size 0 and takes nothing.  Reruns on the same rows agree."""
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               _place(F.col("doc_id"), F.col("text")).alias("place")), "mixing_sizes")
    targets, thresholds = _plan(sized, weights, share, most)
    rules = (targets.alias("t").join(thresholds.alias("h"), F.col("t.source").eqNullSafe(F.col("h.source")))
             .select("t.source", "source_size", "target", "whole", "below", "last"))
    return (sized.alias("d").join(rules.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))
            .select("doc_id", "size", "source_size", "target",
                    ((F.col("whole") + within(F.col("place")).cast("long")) * F.col("size")).alias("taken"), "d.source"))


def mixed(docs: DataFrame, weights=(3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with its own columns.

    Documents without words cost nothing and follow the thresholds too; a source
    in which no document has a word is left out."""
    sized = staged(docs.select("source", word_count(F.col("text")).alias("size"),
                               _place(F.col("doc_id"), F.col("text")).alias("place")), "mixing_sizes")
    _, thresholds = _plan(sized, weights, share, most)
    text_place = _place(docs["doc_id"], docs["text"])
    more = (text_place < F.col("__mix.below")) | F.coalesce(text_place == F.col("__mix.last"), F.lit(False))
    copies = F.col("__mix.whole") + more.cast("long")
    return (docs.join(thresholds.select(F.struct("*").alias("__mix")),
                      docs["source"].eqNullSafe(F.col("__mix.source")))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .drop("__mix", "__copy"))
