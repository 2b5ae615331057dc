"""Near-duplicate documents: a similarity join on word shingles.

Texts are joined when the Jaccard similarity of their five-word shingles reaches
the threshold.  Bands of MinHash values first gather texts that may be similar.
Within such a group, pairs are compared a few MinHash values at a time; a pair is
dropped as soon as the posterior probability that it reaches the threshold falls
below a tolerance, and what remains is verified on the shingles themselves.
Groups are compared in blocks of bounded size, and only counts and one link per
connected text leave a block, so a large group yields no list of pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.staging import staged
from ledgerlens.llm.words import mix, text_slices, window_hashes

SHINGLE = 5
THRESHOLD = 0.8
#: Two texts at similarity s meet with probability 1 - (1 - s ** BAND_ROWS) ** BANDS, 0.9999 at 0.8.
BANDS, BAND_ROWS = 32, 6
#: MinHash values that one comparison step adds, and how many there are at most.
STEP, SIGNATURE = 32, 128
#: A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-5
BLOCK_TEXTS = 512
BUNDLE_TEXTS = 1000

_rng = np.random.Generator(np.random.PCG64(5))
_FACTORS = _rng.integers(0, 2**31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 2**32, BANDS * BAND_ROWS, np.uint32)


def _shingles(s) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a slice and how many each row has; a text of fewer words is one shingle."""
    begins, words, counts = s.window_starts(SHINGLE), s.hashes(), s.counts()
    hashes, rows = window_hashes(words, SHINGLE)[begins] if len(begins) else np.zeros(0, np.uint64), s.row_of_word()[begins]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = mix(np.array([np.bitwise_xor.reduce(mix(words[a:a + n] + np.arange(1, n + 1, dtype=np.uint64)))
                          for a, n in zip(s.row_words[short], counts[short])], np.uint64))
    order = np.argsort(np.concatenate([rows, short]), kind="stable")
    return np.concatenate([hashes, whole])[order], np.bincount(np.concatenate([rows, short]), minlength=s.n_rows)


def _minima(hashes: np.ndarray, starts: np.ndarray, which: range) -> np.ndarray:
    """MinHash values of each set of hashes, one column per hash function."""
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(x * _FACTORS[k] + _TERMS[k], starts) for k in which], axis=1)


def bands(texts: pa.Array) -> pa.Array:
    """The band keys of every text; a text without words has none."""
    lengths, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for s in text_slices(texts):
        hashes, counts = _shingles(s)
        some = counts > 0
        lengths.append(some * BANDS)
        if some.any():
            starts = (np.cumsum(counts) - counts)[some]
            minima = _minima(hashes, starts, range(BANDS * BAND_ROWS)).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), minima.shape[:2])
            for r in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, :, r])
            values.append(keys.reshape(-1).view(np.int64))
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(values), pa.int64()))


def shingle_sets(texts: pa.Array) -> pa.Array:
    """The different shingles of every text, sorted."""
    sets = []
    for s in text_slices(texts):
        hashes, counts = _shingles(s)
        sets += [np.unique(x.view(np.int64)) for x in np.split(hashes, np.cumsum(counts)[:-1])]
    return pa.array(sets, pa.list_(pa.int64()))


def least_matches(n: int, threshold: float, tolerance: float) -> int:
    """Fewest matches among ``n`` MinHash values with which a pair may still reach the threshold.

    With every similarity equally likely beforehand, the posterior probability of
    reaching t after m matches of n is that of at most m successes in n + 1 trials at t."""
    total = 0.0
    for m in range(n + 1):
        total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if total >= tolerance:
            return m
    return n


def _compare(ids: np.ndarray, copies: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], cross: bool):
    """Links of the texts in one block, or between two blocks: ids, linked documents, linked texts, parent."""
    n = len(ids)
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    different, codes = np.unique(np.concatenate(sets), return_inverse=True)
    signatures = _minima(np.concatenate(sets).view(np.uint64), starts, range(SIGNATURE))
    needed = [least_matches(k, THRESHOLD, TOLERANCE) for k in range(STEP, SIGNATURE + 1, STEP)]
    marked = np.zeros(len(different), bool)
    documents, texts, parent = np.zeros(n, np.int64), np.zeros(n, np.int64), np.arange(n)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i in range(n - 1):
        others = np.arange(i + 1, n)
        if cross:
            others = others[blocks[others] != blocks[i]]
        # Sets of too different sizes cannot reach the threshold.
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[small >= THRESHOLD * large]
        matches = np.zeros(len(others), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * STEP, (k + 1) * STEP)
            matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if not len(others):
            continue
        own = codes[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        if 4 * len(others) > n:
            common = np.add.reduceat(marked[codes], starts, dtype=np.int64)[others]
        else:
            common = np.array([marked[codes[starts[j]:starts[j] + sizes[j]]].sum() for j in others])
        marked[own] = False
        linked = others[common >= THRESHOLD * (sizes[others] + sizes[i] - common) - 1e-9]
        documents[i] += copies[linked].sum()
        documents[linked] += copies[i]
        texts[i] += len(linked)
        texts[linked] += 1
        for j in linked:
            a, b = root(i), root(j)
            parent[max(a, b)] = min(a, b)
    return ids, documents, texts, ids[[root(i) for i in range(n)]]


LINKS = pa.schema([("rep", pa.int64()), ("documents", pa.int64()), ("texts", pa.int64()), ("parent", pa.int64())])


def _linked(table: pa.Table) -> pa.Table:
    """Compares the groups, or pairs of blocks, that one bundle holds."""
    keys = np.stack([np.asarray(table[c]) for c in ("label", "i", "j")])
    order = np.lexsort((np.asarray(table["rep"]), keys[2], keys[1], keys[0]))
    keys = keys[:, order]
    ids, copies, blocks = (np.asarray(table[c])[order] for c in ("rep", "copies", "block"))
    sets = table["shingles"].combine_chunks()
    edges = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    parts = []
    for a, b in zip(edges, np.append(edges[1:], len(order))):
        own = [np.asarray(sets[int(k)].values) for k in order[a:b]]
        parts.append(_compare(ids[a:b], copies[a:b], blocks[a:b], own, keys[1, a] != keys[2, a]))
    return pa.Table.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*parts)], schema=LINKS)


def join_similar(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, class_id, n_links and n_texts.

    class_id is the smallest id among all documents that links connect with this
    one, n_links how many documents are similar to it, equal texts included, and
    n_texts how many different other texts are.  Equal texts are compared once.
    A row that repeats an id and its text is one more equal text; different texts
    need different ids.  Null texts and texts without words are similar to nothing."""
    keyed = staged(docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("key"),
                               F.arrow_udf(bands, "array<long>")("text").alias("bands")), "similar_bands")
    reps = staged(keyed.filter("size(bands) > 0").groupBy("key")
                  .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
                  "similar_texts")
    # One link per text and band, to the smallest id in the band.
    banded = reps.select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.max("rep").alias("other")).filter("hub < other")
    together = components(banded.join(hubs.select("band", "hub"), "band")
                          .select(F.col("rep").alias("u"), F.col("hub").alias("v")))
    together = together.unionByName(together.select(F.col("root").alias("node"), "root").distinct())
    members = staged(together.join(reps.select(F.col("rep").alias("node"), "copies"), "node")
                     .select(F.col("node").alias("rep"), F.col("root").alias("label"), "copies"), "similar_groups")
    sizes = members.groupBy("label").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    # Both sides grow with the corpus; sorting them keeps one plan at every size.
    texts = (docs.select(F.col("doc_id").alias("rep"), "text").join(members.join(sizes, "label").hint("merge"), "rep")
             .dropDuplicates(["rep"]))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    bundles = members.count() // BUNDLE_TEXTS + 1
    bundle = F.when(F.col("blocks") > 1, F.xxhash64("label", "i", "j")).otherwise(
        F.pmod(F.xxhash64("label"), F.lit(bundles)))
    compared = staged(
        texts.select("rep", "label", "copies", "blocks", block.alias("block"),
                     F.arrow_udf(shingle_sets, "array<long>")("text").alias("shingles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .withColumn("bundle", bundle).drop("other", "blocks")
        .groupBy("bundle").applyInArrow(_linked, "rep long, documents long, texts long, parent long"), "similar_links")
    links = compared.groupBy("rep").agg(F.sum("documents").alias("documents"), F.sum("texts").alias("texts"))
    classes = components(compared.select(F.col("rep").alias("u"), F.col("parent").alias("v")))
    known = (reps.select("key", "rep", "copies").join(links, "rep", "left")
             .join(classes.withColumnRenamed("node", "rep"), "rep", "left")
             .select("key", F.coalesce("root", "rep").alias("class_id"), F.coalesce("texts", F.lit(0)).alias("n_texts"),
                     (F.col("copies") - 1 + F.coalesce("documents", F.lit(0))).alias("n_links")))
    return (keyed.select("doc_id", "key").join(known, "key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("n_texts", F.lit(0)).cast("long").alias("n_texts")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those similar to others, but for the smallest id of every connected group.

    Of rows that repeat an id and its text, null or not, one is kept.  Rows without an id are all kept."""
    extra = staged(join_similar(docs).filter("class_id < doc_id").select("doc_id").distinct(), "similar_extra")
    repeated = staged(docs.groupBy("doc_id", F.md5(F.col("text").cast("binary"))).count().filter("count > 1")
                      .select("doc_id").distinct(), "repeated_documents")
    single = docs.join(extra.unionByName(repeated), "doc_id", "left_anti")
    once = (docs.join(repeated, "doc_id", "left_semi").join(extra, "doc_id", "left_anti")
            .dropDuplicates(["doc_id", "text"]))
    return single.unionByName(once).select(*docs.columns)
