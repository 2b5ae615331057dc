"""Removal of long passages that repeat across documents.

A passage of WINDOW words counts as repeated when the same words also start
somewhere in a document with a smaller id.  Comparing every window of the corpus
would shuffle every word, so shorter anchors are compared first, and only at
positions that belong to a difference cover: for any two positions some shift
below PERIOD moves both into the cover.  Two equal windows therefore share an
anchor, however they are aligned, and only windows around shared anchors are
extended to their full length and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.words import text_slices, window_hashes

WINDOW = 50
PERIOD = 31
#: Every difference modulo 31 occurs between two of these.
COVER = np.array([1, 5, 11, 24, 25, 27])
ANCHOR = WINDOW - PERIOD + 1


def _list_array(lengths: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, kind))


def anchors(texts: pa.Array) -> pa.Array:
    """Hashes of the ANCHOR words at each cover position of every text, in order."""
    lengths, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for s in text_slices(texts):
        begins = s.window_starts(ANCHOR)
        rows = s.row_of_word()[begins]
        chosen = np.isin((begins - s.row_words[rows]) % PERIOD, COVER)
        values.append(window_hashes(s.hashes(), ANCHOR)[begins[chosen]].view(np.int64) if len(begins) else values[0])
        lengths.append(np.bincount(rows[chosen], minlength=s.n_rows))
    return _list_array(np.concatenate(lengths), np.concatenate(values), pa.int64())


def windows(texts: pa.Array, shared: pa.Array) -> pa.Array:
    """Start and 96-bit hash of every window that holds one of the text's shared anchors, given by number."""
    fields = [("pos", pa.int32()), ("h", pa.int64()), ("g", pa.int32())]
    lengths, parts = [np.zeros(0, np.int64)], [(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int32))]
    counts = np.asarray(shared.value_lengths().fill_null(0))
    numbers = np.asarray(shared.flatten()).astype(np.int64)
    upto = np.concatenate([[0], np.cumsum(counts)])
    for s in text_slices(texts):
        begins, rows = s.window_starts(WINDOW), s.row_of_word()
        last = s.first_row + s.n_rows
        own = numbers[upto[s.first_row]:upto[last]]
        at = (own // len(COVER) * PERIOD + COVER[own % len(COVER)]
              + np.repeat(s.row_words[:-1], counts[s.first_row:last]))
        seen = np.zeros(len(rows) + 1, np.int64)
        seen[at + 1] = 1
        seen = np.cumsum(seen)                      # shared anchors before each word
        chosen = begins[seen[begins + PERIOD] > seen[begins]] if len(begins) else begins
        if len(chosen):
            h = window_hashes(s.hashes(0), WINDOW, 0)[chosen].view(np.int64)
            g = (window_hashes(s.hashes(1), WINDOW, 1)[chosen] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            parts.append(((chosen - s.row_words[rows[chosen]]).astype(np.int32), h, g))
        lengths.append(np.bincount(rows[chosen], minlength=s.n_rows))
    values = pa.StructArray.from_arrays([pa.array(np.concatenate(c), f[1]) for c, f in zip(zip(*parts), fields)],
                                        names=[f[0] for f in fields])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.concatenate(lengths))]), pa.int32()), values)


def cut(texts: pa.Array, starts: pa.Array, copied: pa.Array) -> pa.Array:
    """Word counts, removed words and the kept words of every text, given the starts of its repeated windows."""
    n_words, n_removed, kept = [], [], []
    for text, begins, copy in zip(texts.to_pylist(), starts, copied.to_pylist()):
        words = (text or "").encode().split()
        drop = np.zeros(len(words) + 1, np.int64)
        if copy and len(words) >= WINDOW:
            drop[0] = 1
        elif begins.is_valid and len(begins.values):
            at = np.asarray(begins.values)
            np.add.at(drop, at, 1)
            np.add.at(drop, at + WINDOW, -1)
        gone = np.cumsum(drop)[:-1] > 0
        n_words.append(len(words))
        n_removed.append(int(gone.sum()))
        kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if gone.any() else b" ".join(words))
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())],
                                      names=["n_words", "n_removed", "kept"])


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id with ``copied``, true when a smaller id has the same text, or ``starts``, its repeated windows.

    Documents without repeated windows have no row.  Of equal texts only the one
    with the smallest id is compared with others: the rest repeat it whole."""
    keyed = staged(docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("key"),
                               F.arrow_udf(anchors, "array<long>")("text").alias("anchors")), "passage_anchors")
    firsts = keyed.filter("key is not null").groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = staged(keyed.select("doc_id", "key").join(firsts.filter("n > 1"), "key")
                    .filter("doc_id > first").select("doc_id").distinct(), "passage_copies")
    own = keyed.filter("size(anchors) > 0").join(copies, "doc_id", "left_anti")
    numbered = own.select("doc_id", F.posexplode("anchors").alias("number", "anchor"))
    shared = (numbered.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .filter("a < b").select("anchor"))
    hits = staged(numbered.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list("number").alias("shared")),
                  "passage_hits")
    found = staged(docs.select("doc_id", "text").join(hits, "doc_id")
                   .select("doc_id", F.explode(F.arrow_udf(windows, "array<struct<pos:int,h:long,g:int>>")(
                       "text", "shared")).alias("w")).select("doc_id", "w.*"), "passage_windows")
    firsts = found.groupBy("h", "g").agg(F.min("doc_id").alias("first"))
    starts = (found.join(firsts, ["h", "g"]).filter("first < doc_id")
              .groupBy("doc_id").agg(F.collect_list("pos").alias("starts")))
    return starts.select("doc_id", F.lit(False).alias("copied"), "starts").unionByName(
        copies.select("doc_id", F.lit(True).alias("copied"), F.lit(None).cast("array<int>").alias("starts")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and ``kept``, the other words joined by one space.

    A null text has no words.  Ids must be unique."""
    marked = docs.select("doc_id", "text").join(staged(repeated_windows(docs), "passage_repeats"), "doc_id", "left")
    result = F.arrow_udf(cut, "n_words long, n_removed long, kept string").asNondeterministic()("text", "starts", "copied")
    return marked.select("doc_id", result.alias("r")).select("doc_id", "r.*")


def passage_digest(docs: DataFrame) -> DataFrame:
    """The counts of ``without_repeats`` with a digest of the kept words."""
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
