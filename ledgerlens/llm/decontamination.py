"""Benchmark passages in training documents, found through a positional inverted index.

A benchmark item is cut into windows of consecutive words.  The index holds the
document and position of every occurrence of each window's rarest words, as
counted over the whole corpus.  Lists of one window are shifted by the words'
places in it and intersected: occurrences that agree on where the window would
start are phrase candidates, which are then compared word by word; occurrences
that only lie close together are proximity matches.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.staging import staged

#: ASCII letters and digits and all characters beyond ASCII form words; this is what lies between them.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WINDOW_WORDS = 10
#: Words of each window whose postings are stored and intersected.
RARE_WORDS = 3
#: Groups over which the documents with one benchmark item are spread in joins with it.
SPREAD = 32
#: Words by which the shifted postings of a proximity match may differ.
NEAR_WORDS = 20


def _words(text: Column) -> Column:
    """The words of a text; a gap at either end leaves an empty string there."""
    return F.split(F.coalesce(text, F.lit("")), GAP + "+")


def _word_count(text: Column) -> Column:
    at_ends = sum(F.substring(text, at, 1).rlike(GAP).cast("long") for at in (1, -1))
    return F.when(F.length(text) > 0, F.size(_words(text)) - at_ends).otherwise(0).cast("long")


def _folded(words: Column) -> Column:
    """The words with A-Z in lower case and all other characters unchanged."""
    return F.transform(words, lambda w: F.translate(w, string.ascii_uppercase, string.ascii_lowercase))


def item_windows(items: DataFrame, k: int = WINDOW_WORDS) -> DataFrame:
    """Per item text: item (a key), item_id, its words, and ``at`` and ``words`` of every window.

    An item shorter than ``k`` words is one window.  Items without words have none."""
    whole = (items.select("item_id", F.filter(_folded(_words(F.col("text"))), lambda w: w != "").alias("item_words"))
             .filter("size(item_words) > 0").distinct().withColumn("item", F.xxhash64("item_id", "item_words")))
    starts = F.sequence(F.lit(0), F.greatest(F.size("item_words") - k, F.lit(0)))
    return (whole.withColumn("at", F.explode(starts))
            .withColumn("words", F.slice("item_words", F.col("at") + 1, F.lit(k))))


def term_counts(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """How often every benchmark word occurs in the corpus.

    Lower case beyond A-Z merges a few more words here; the final comparison tells them apart."""
    terms = staged(windows.select(F.explode(F.transform("words", F.lower)).alias("term")).distinct(), "benchmark_terms")
    return docs.select(F.explode(_words(F.lower("text"))).alias("term")).join(terms, "term").groupBy("term").count()


def rare_terms(counts: DataFrame, windows: DataFrame) -> DataFrame:
    """The rarest words of each window: item, at, place in the item and term.

    A window with a word that the corpus lacks cannot occur and has no rows."""
    terms = (windows.select("item", "at", F.posexplode("words").alias("place", "term"))
             .withColumns({"term": F.lower("term"), "place": F.col("place") + F.col("at")}))
    window = Window.partitionBy("item", "at")
    return (terms.join(counts, "term", "left")
            .withColumn("known", F.count("count").over(window) == F.count(F.lit(1)).over(window)).filter("known")
            .withColumn("rank", F.row_number().over(window.orderBy("count", "place")))
            .filter(F.col("rank") <= RARE_WORDS).select("item", "at", "place", "term"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """doc, pos and term of every occurrence of ``terms`` in the corpus."""
    return docs.select("doc", F.posexplode(_words(F.lower("text"))).alias("pos", "term")).join(terms, "term")


def _with_item(found: DataFrame, items: DataFrame) -> DataFrame:
    """Joins rows of documents with those of benchmark items, so that an item that many documents have is many small groups."""
    spread = items.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return found.withColumn("group", F.pmod("doc", F.lit(SPREAD)).cast("int")).join(spread, ["item", "group"]).drop("group")


def candidates(docs: DataFrame, windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Phrase candidates (doc, item, start, ats), where ``start`` is that of the whole item, and proximity matches (doc, item)."""
    counts = staged(term_counts(docs, windows), "benchmark_term_counts")
    rare = staged(rare_terms(counts, windows), "benchmark_rare_terms")
    # A table of their own, so that Spark knows how few they are.
    terms = staged(rare.select("term").distinct(), "benchmark_rare_words")
    index = staged(positional_index(docs, terms), "benchmark_postings")
    needs = (rare.groupBy("item", "at").agg(F.collect_set("place").alias("places"))
             .groupBy("item").agg(F.collect_list(F.struct("at", "places")).alias("windows"),
                                  F.min(F.size("places")).alias("least")))
    # Windows of an item share their rare words, so each occurrence is shifted once per item.
    shifted = (index.join(rare.select("item", "place", "term").distinct(), "term")
               .groupBy("doc", "item")
               .agg(F.collect_list(F.struct((F.col("pos") - F.col("place")).alias("start"), "place")).alias("hits")))
    shifted = (_with_item(shifted, needs.select("item", "least"))
               .filter(F.size(F.array_distinct("hits.place")) >= F.col("least")))
    shifted = staged(shifted.select("doc", "item", F.inline("hits")), "benchmark_alignments")
    complete = F.transform(F.filter("windows", lambda w: F.size(F.array_except(w["places"], F.col("seen"))) == 0), lambda w: w["at"])

    def intersected(*by: str) -> DataFrame:
        return (_with_item(shifted.groupBy("doc", "item", *by).agg(F.collect_set("place").alias("seen")), needs)
                .filter(F.size("seen") >= F.col("least"))
                .withColumn("ats", complete).filter("size(ats) > 0").drop("windows", "least", "seen"))

    phrases = intersected("start")
    # Every span of NEAR_WORDS lies whole in one of two overlapping rows of blocks.
    block = F.explode(F.array(F.floor(F.col("start") / (2 * NEAR_WORDS)) * 2,
                              F.floor((F.col("start") + NEAR_WORDS) / (2 * NEAR_WORDS)) * 2 + 1))
    shifted = shifted.withColumn("block", block)
    return phrases, intersected("block").select("doc", "item").distinct()


def find_items(docs: DataFrame, items: DataFrame, into: str = "found") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, hits (word positions), items (ids as sorted strings) and near_items.

    A null text has no words.  Passages of an item without an id are hits, but it is in no list of items.  Every row
    is judged by its own text, so repeated or null ids do no harm."""
    windows = staged(item_windows(items), "benchmark_windows")
    texts = windows.select("item", "item_id", "item_words").distinct()
    # Equal rows share a key; should others ever do, the final comparison tells them apart.
    key = F.xxhash64(docs["doc_id"], docs["text"])
    phrases, near = candidates(docs.select(key.alias("doc"), "text"), windows)
    spots = (_with_item(phrases, texts).select("doc", "item_id", "item_words", "start", F.explode("ats").alias("at"))
             .select("doc", F.struct("item_id", (F.col("start") + F.col("at")).alias("start"), F.slice(
                 "item_words", F.col("at") + 1, F.lit(WINDOW_WORDS)).alias("words")).alias("spot"))
             .groupBy("doc").agg(F.collect_set("spot").alias("spots")))
    close = _with_item(near, texts).groupBy("doc").agg(F.collect_set(F.col("item_id").cast("string")).alias("near"))
    leads = staged(close.join(spots, "doc", "left").select(F.struct("*").alias("__lead")), "benchmark_candidates")
    words = F.when(F.col("__lead.spots").isNotNull(), _folded(_words(docs["text"])))
    joined = docs.join(leads, key == F.col("__lead.doc"), "left").withColumn("__words", words)
    exact = F.filter("__lead.spots", lambda s: F.slice(F.col("__words"), F.greatest(s["start"], F.lit(0)) + 1,
                                                       F.size(s["words"])) == s["words"])
    joined = joined.withColumn("__exact", F.coalesce(exact, F.array().cast(
        "array<struct<item_id:bigint,start:int,words:array<string>>>")))
    hits = F.array_distinct(F.flatten(F.transform("__exact", lambda s: F.sequence(
        s["start"], s["start"] + F.size(s["words"]) - 1))))
    ids = F.array_sort(F.array_compact(F.array_distinct(F.transform("__exact", lambda s: s["item_id"].cast("string")))))
    near_ids = F.array_except(F.coalesce("__lead.near", F.array().cast("array<string>")), ids)
    return (joined.withColumn(into, F.struct(_word_count(F.coalesce(docs["text"], F.lit(""))).alias("n_words"), hits.alias("hits"), ids.alias("items"),
                                             F.array_sort(near_ids).alias("near_items")))
            .drop("__lead", "__words", "__exact"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: words, words hit, benchmark items found, a digest of their ids, and items that are only near."""
    found = find_items(docs.select("doc_id", "text"), items)
    n_hit = F.size("found.hits").cast("long")
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), F.size("found.near_items").cast("long").alias("n_near_items"))


def clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, with their own columns."""
    return find_items(docs, items, "__found").filter(F.size("__found.hits") == 0).drop("__found")
