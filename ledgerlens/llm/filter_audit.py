"""What each filter of a cleaning run removes, for every order of the filters.

Each filter has a table of the documents that fail it.  A document is removed by
the first filter of the order that it fails, so what a filter removes after
others is its table without the rows of their tables (left anti joins), and the
labelled documents lost there are those that a table of labels holds as well
(left semi joins).  What a filter removes depends on the set of filters before
it, not on their order: every failing row is laid out once for each such set,
all on the document's key, and one pass of anti joins then serves all orders.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: The document's own id and a hash of its text, so that rows that repeat an id are told apart.
KEY = "_row"


def text_filters(text: Column, words: Column) -> dict[str, Column]:
    """Failure conditions on a text that is never null and on its words, by filter name.

    A: under 100 words.  B: under 80% of the words are different.  C: over 10%
    of the characters are A-Z.  D: holds a symbol of markup."""
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"A": F.size(words) < 100,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
            "C": capitals * 100 > F.length(text) * 10,
            "D": text.rlike("[#$%&*|]")}


def keyed(docs: DataFrame, part: str) -> DataFrame:
    """One narrow row per document: key, part, digest of the text and the names of the text filters that it fails."""
    read = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    cut = read.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    conditions = text_filters(F.col("text"), F.col("words"))
    return cut.select(
        F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")).alias(KEY), "part",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in conditions.items()])).alias("failed"))


def later_copies(rows: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose text a smaller document id has too.

    Only one row per text and input split is shuffled for the smallest id, and
    the rest is a join on the document, so a text with many copies stays spread
    out.  A row without an id is never a later copy, nor does it make others one."""
    with_id = rows.filter(F.col(f"{KEY}.id").isNotNull())
    first = with_id.groupBy("digest").agg(F.min(KEY).alias(KEY)).select(KEY)
    return with_id.join(first, KEY, "left_anti")


def failing_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """One stored table (key, part) for each of the filters A to D and for E, which fails later copies."""
    tables = {name: rows.filter(F.array_contains("failed", name)) for name in "ABCD"} | {"E": later_copies(rows)}
    return {name: staged(t.select(KEY, "part"), f"failing_{name}") for name, t in tables.items()}


def removals(failing: dict[str, DataFrame], losses: dict[str, DataFrame]) -> DataFrame:
    """Rows per part, filter and set of filters applied before it: ``removed``, and one count per table of losses.

    ``losses`` holds tables with a column ``id``.  A combination without rows has no row here."""
    names = list(failing)
    rows = reduce(DataFrame.unionByName, [t.withColumn("filter", F.lit(name)) for name, t in failing.items()])
    counted = [rows.withColumn("count", F.lit("removed"))]
    for name, ids in losses.items():
        ids = ids.select(F.col("id").alias("_id"))
        counted.append(rows.join(ids, F.col(f"{KEY}.id") == F.col("_id"), "left_semi").withColumn("count", F.lit(name)))
    before = F.create_map(*[x for name in names for x in (F.lit(name), F.array(*[
        F.lit("".join(s)) for n in range(len(names)) for s in combinations([m for m in names if m != name], n)]))])
    # Placed by document before the rows are multiplied; the anti joins keep this placement.
    laid_out = reduce(DataFrame.unionByName, counted).repartition(KEY)
    laid_out = laid_out.withColumn("before", F.explode(before[F.col("filter")]))
    for name, table in failing.items():
        gone = table.select(F.col(KEY).alias("_gone"))
        laid_out = laid_out.join(gone, (F.col(KEY) == F.col("_gone")) & F.col("before").contains(name), "left_anti")
    counts = [F.count_if(F.col("count") == c).alias(c) for c in ("removed", *losses)]
    return laid_out.groupBy("part", "filter", "before").agg(*counts)


def interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Effects of the filters A to E (later copies of a text) in each of their orders, per part and step.

    Returns part, filter_order, step and the counts kept, removed, redundant
    (failing, but removed before), unique_fails (failing this filter only),
    good_lost and toxic_lost (removed here, by ``labels``) and shapley (removed
    by this filter, summed over all orders).  Every combination has a row.

    A null part is the part '', a null text is empty.  Repeated rows of
    ``docs`` count each; repeated labels count once, and labels without an id not at all.  An empty table has no
    parts and no rows.  Columns other than doc_id, text and ``part`` are not read."""
    rows = staged(keyed(docs, part), "filter_rows")
    failing = failing_tables(rows)
    losses = {"good_lost": labels.filter("quality = 1").select(F.col("doc_id").alias("id")),
              "toxic_lost": labels.filter("toxic = 1").select(F.col("doc_id").alias("id"))}
    removed = removals(failing, losses)
    names = sorted(failing)
    steps = [(f"{''.join(o)}", i + 1, f, "".join(sorted(o[:i]))) for o in permutations(names) for i, f in enumerate(o)]
    plan = F.array(*[F.struct(F.lit(o).alias("filter_order"), F.lit(i).alias("step"), F.lit(f).alias("filter"),
                              F.lit(b).alias("before")) for o, i, f, b in steps])
    # One entry per part and set of filters: small, whatever the number of documents.
    table = staged(removed, "filter_removals")
    totals = rows.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
    alone = table.filter("before = ''").select("part", "filter", F.col("removed").alias("failing"))
    last = table.filter(F.length("before") == len(names) - 1).select("part", "filter", F.col("removed").alias("unique_fails"))
    out = (totals.withColumn("s", F.explode(plan)).select("part", "documents", "s.*")
           .join(table, ["part", "filter", "before"], "left").join(alone, ["part", "filter"], "left")
           .join(last, ["part", "filter"], "left").na.fill(0))
    up_to_here = "sum(removed) OVER (PARTITION BY part, filter_order ORDER BY step)"
    return out.select(
        "part", "filter_order", "step", (F.col("documents") - F.expr(up_to_here)).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost",
        F.expr("sum(removed) OVER (PARTITION BY part, filter)").alias("shapley"))
