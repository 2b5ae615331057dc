"""Log-probabilities of whole texts under a trigram model of the training documents.

Documents are packed into blocks.  Each block sends its different words, word
pairs and triples, with their counts in its training documents, to shards of the
key space and gets the counts over all training documents back.  That gives a block
exactly the part of the model that its texts need, whatever the size of the whole.

The part is laid out as a trie in a memory-mapped file.  Each order is a level that
holds the last words of its n-grams, with quantised probabilities beside them, and
Elias-Fano coded pointers say where the successors of each n-gram of the order below
begin.  Orders are interpolated by Witten-Bell: the more different words have
followed a context for its count, the more the shorter context weighs.  A context
seen n times is taken to have n ** g different successors, with a growth g per order
that makes these add up to the number of different n-grams there are.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.words import mix, text_slices

BLOCK_BYTES = 4 << 20
#: Blocks whose share of the keys one shard takes on average.
SHARD_BLOCKS = 4
#: Probabilities are kept as multiples of this in log10.
QUANTUM = 1 / 2048
END = np.uint64(0x51ED270B7F4A7C15)
#: Growths for which the successors are added up.
GROWTHS = np.linspace(0, 1, 21)
#: Bits of a key inside its shard, by order.  Of the pairs and triples about one in 500,000 shares its counts with another.
KEY_BITS = {1: 48, 2: 40, 3: 40}

BLOCKS = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                    ("texts", pa.binary())])
MESSAGES = "block long, order int, shard int, keys binary, counts binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of about BLOCK_BYTES of text each; a block's id is that of a row in it, so it is the same in a rerun."""
    held, size = [], 0

    def row() -> pa.RecordBatch:
        t = pa.Table.from_batches(held)
        texts = pa.BufferOutputStream()
        with pa.ipc.new_stream(texts, t.select(["text"]).schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(t.select(["text"]))
        return pa.RecordBatch.from_arrays(
            [pa.array([t["row_id"][0].as_py()], pa.int64()), pa.array([t["doc_id"].to_pylist()], BLOCKS.field("doc_ids").type),
             pa.array([t["held_out"].to_pylist()], BLOCKS.field("held_out").type), pa.array([texts.getvalue().to_pybytes()])], schema=BLOCKS)

    for batch in batches:
        sizes = np.cumsum(pa.compute.binary_length(batch["text"].fill_null("")).to_numpy(zero_copy_only=False) + 16)
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = min(int(np.searchsorted(sizes, done + BLOCK_BYTES - size)) + 1, batch.num_rows)
            held.append(batch.slice(start, end - start))
            size += int(sizes[end - 1] - done)
            start = end
            if size >= BLOCK_BYTES:
                yield row()
                held, size = [], 0
    if held:
        yield row()


def _tokens(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts in a row, of their pairs and of their triples; the positions where triples end; tokens per text.

    Each text is closed by END and begins after one.  Its first token ends no triple."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for s in text_slices(texts):
        hashes.append(s.hashes(fold_case=True))
        counts.append(s.counts())
    counts = np.concatenate(counts) + 1
    tokens = np.full(counts.sum(), END)
    inner = np.ones(len(tokens), bool)
    inner[np.cumsum(counts) - 1] = False
    tokens[inner] = np.concatenate(hashes)
    before = np.concatenate([[END], tokens[:-1]])             # a text begins after an END
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    later = np.flatnonzero(np.concatenate([[False], inner[:-1]]))
    triples = mix(pairs[later - 1] * np.uint64(0xD6E8FEB86659FD93) + tokens[later])
    return [tokens, pairs, triples], later, counts


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different keys ordered by shard, the place of each given key among them, and where each shard begins."""
    # The lowest bits choose the shard, the highest are the key inside it.
    order_key = (keys & np.uint64(0xFFFF)) % np.uint64(shards) << np.uint64(48) | keys >> np.uint64(16)
    different, place = np.unique(order_key, return_inverse=True)
    return different, place.astype(np.int32), np.searchsorted(different, np.arange(shards + 1, dtype=np.uint64) << np.uint64(48))


def _planes(values: np.ndarray) -> bytes:
    """Compressed: first the lowest byte of every value, then the next ones, as bytes of one place resemble each other."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T), 1)


def _values(planes: bytes, kind) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).reshape(-1).view(kind)


def _messages(block: int, order: int, different: np.ndarray, edges: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per shard that has keys of this order; sorted keys are sent as the steps between them."""
    keys = (different & np.uint64((1 << 48) - 1)) >> np.uint64(48 - KEY_BITS[order])
    rows = [(block, order, s, _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(values[a:b]))
            for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
    if rows:
        names = ("block", "order", "shard", "keys", "counts")
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def _counted(block: dict, shards: int) -> tuple[np.ndarray, np.ndarray, Iterator[tuple]]:
    """Where triples end, tokens per text, and for one order after the other: the different keys, each key's place, shard edges, own counts."""
    keys, later, counts = _tokens(pa.ipc.open_stream(block["texts"].as_buffer()).read_all()["text"].combine_chunks())
    learnt = np.repeat(~np.asarray(block["held_out"].values.to_numpy(zero_copy_only=False), bool), counts)

    def orders() -> Iterator[tuple]:
        for known in (learnt, learnt, learnt[later]):
            different, place, edges = _by_shard(keys.pop(0), shards)
            yield different, place, edges, np.bincount(place[known], minlength=len(different)).astype(np.uint32)
    return later, counts, orders()


class Counted:
    """The different n-grams of a block's texts, by order, and how often its own training texts have them."""

    def __init__(self, block: dict, shards: int):
        self.later, self.counts, orders = _counted(block, shards)
        self.different, self.place, self.edges, self.own = zip(*orders)

    def learn(self, answers: list[dict]) -> None:
        """Takes the counts over all blocks, and adds each pair's and triple's context and last word."""
        self.all = _answered(answers, 3)
        word, pair, triple = self.place
        end = word[self.counts[0] - 1]
        at = [np.zeros(len(d), np.int64) for d in self.different[1:]]
        at[0][pair] = np.arange(len(pair))                    # one occurrence of each
        at[1][triple] = self.later
        self.context = [np.concatenate([[end], word[:-1]])[at[0]], pair[at[1] - 1]]
        self.last = [word[a] for a in at]
        self.ending = pair[at[1]]                             # the pair that each triple ends with


def _answered(answers: list[dict] | None, orders: int) -> list[np.ndarray]:
    """The values of each order, in the order of its keys."""
    rows = sorted((a["order"], a["shard"], a["bytes_each"], a["counts"]) for a in answers or [])
    return [np.concatenate([np.zeros(0, np.int64)] + [
        _values(c, f"<u{each}").astype(np.int64) for o, _, each, c in rows if o == order]) for order in range(1, orders + 1)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {c: batch[c][i] for c in batch.schema.names}


def _ask(shards: int):
    """Per block, order and shard: the different keys and how often the block's training texts have them."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for order, (different, _, edges, own) in enumerate(_counted(block, shards)[2], 1):
                yield from _messages(block["block"].as_py(), order, different, edges, own)
    return ask


ANSWERS = pa.schema([("block", pa.int64()), ("order", pa.int32()), ("shard", pa.int32()), ("bytes_each", pa.int32()),
                     ("counts", pa.binary()), ("all", pa.int64()), ("different", pa.int64()),
                     ("successors", pa.list_(pa.float64()))])
ANSWER_COLUMNS = "block long, order int, shard int, bytes_each int, counts binary, all long, different long, successors array<double>"


def _answer(asked: pa.Table) -> pa.Table:
    """The sums over all blocks for every key that was asked for, and one row with the shard's sums."""
    parts = [np.cumsum(_values(keys, np.uint64), dtype=np.uint64) for keys in asked["keys"].to_pylist()]
    different, place = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.concatenate([_values(c, np.uint32) for c in asked["counts"].to_pylist()])
    total = np.rint(np.bincount(place, counts, len(different))).astype(np.int64)
    # Counts are 64 bits wide in shards that need it.
    each = 4 if total.max(initial=0) < 2**32 else 8
    answers = np.split(total.astype(f"<u{each}")[place], np.cumsum([len(p) for p in parts])[:-1])
    n, order, shard = len(parts), asked["order"][0].as_py(), asked["shard"][0].as_py()
    return pa.Table.from_arrays([
        pa.array(asked["block"].to_pylist() + [None], pa.int64()), pa.array([order] * (n + 1), pa.int32()),
        pa.array([shard] * (n + 1), pa.int32()), pa.array([each] * (n + 1), pa.int32()), pa.array([_planes(a) for a in answers] + [None], pa.binary()),
        pa.array([0] * n + [int(total.sum())], pa.int64()), pa.array([0] * n + [int((total > 0).sum())], pa.int64()),
        pa.array([None] * n + [[float((total[total > 0] ** g).sum()) for g in GROWTHS]], pa.list_(pa.float64()))], schema=ANSWERS)


class Packed:
    """Numbers below ``1 << bits``, one after the other without gaps."""

    def __init__(self, values: np.ndarray, bits: int, file):
        self.bits = bits
        planes = np.zeros((len(values), bits), np.uint8)
        for bit in range(bits):
            planes[:, bit] = values >> bit & 1
        # Eight more bytes let every value be read as part of a 64-bit number.
        self.data = _mapped(np.append(np.packbits(planes, bitorder="little"), np.zeros(8, np.uint8)), file)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        at = places.astype(np.int64) * self.bits
        eights = np.ndarray((len(self.data) - 7,), "<i8", self.data.data, strides=(1,))
        return eights[at >> 3] >> (at & 7) & (1 << self.bits) - 1


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)
#: The ones of every byte, and where its first to eighth one stands.
ONES = _BITS.sum(axis=1)
PLACE_OF_ONE = np.argsort(1 - _BITS.astype(np.int8), axis=1, kind="stable")


class EliasFano:
    """A sequence that never falls, from 0 to ``bound``: low bits packed, high bits in unary."""

    def __init__(self, values: np.ndarray, bound: int, file):
        bits = max(0, (bound // max(len(values), 1)).bit_length() - 1)
        unary = np.zeros((bound >> bits) + len(values) + 1, np.uint8)
        unary[(values >> bits) + np.arange(len(values))] = 1
        high = np.packbits(unary)
        # How many ones there are up to the end of each byte, to find a value's one without unpacking all.
        self.upto = _mapped(np.cumsum(ONES[high], dtype=np.int64), file)
        self.high, self.low = _mapped(high, file), Packed(values, bits, file)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.upto, places, side="right")
        before = np.where(byte > 0, self.upto[np.maximum(byte, 1) - 1], 0)
        one = byte * 8 + PLACE_OF_ONE[self.high[byte], places - before]
        return one - places << self.low.bits | self.low[places]


class Level:
    """The n-grams of one order that training texts have, by context and last word."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, n_contexts: int, n_words: int, file):
        self.size = len(words)
        self.pointers = EliasFano(np.searchsorted(contexts, np.arange(n_contexts + 1)), self.size, file)
        self.words = Packed(words, n_words.bit_length(), file)

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The place of each n-gram, or -1; a context of -1 has no successors."""
        found = np.full(len(words), -1)
        asked = np.flatnonzero(contexts >= 0)
        first, end = self.pointers[contexts[asked]], self.pointers[contexts[asked] + 1]
        last, wanted = end.copy(), words[asked]
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) // 2
            less = self.words[middle] < wanted[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
            open_ = open_[first[open_] < last[open_]]
        some = np.flatnonzero(first < end)
        some = some[self.words[first[some]] == wanted[some]]
        found[asked[some]] = first[some]
        return found


def _codes(probabilities: np.ndarray, file) -> np.ndarray:
    # Pairs that end a text have no successors and deal out nothing.
    return _mapped(np.minimum(np.rint(-np.log10(np.maximum(probabilities, 1e-30)) / QUANTUM), 65535).astype(np.uint16), file)


def _mapped(values: np.ndarray, file) -> np.ndarray:
    """``values`` written at the end of ``file`` and mapped from there."""
    if not len(values):
        return values
    file.seek(0, 2)
    start = file.tell()
    values.tofile(file)
    file.flush()
    return np.memmap(file, values.dtype, "r", start, values.shape)


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _score(shards: int, n_all: int, n_different: int, growths: list[float]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield _score_block(block, shards, n_all, n_different, growths)
    return score


def _score_block(block: dict, shards: int, n_all: int, n_different: int, growths: list[float]) -> pa.RecordBatch:
    c = Counted(block, shards)
    c.learn(block["answers"].as_py())
    word = c.place[0]
    # Any smoothed word keeps half a count, and one more word stands for all unknown ones.
    base = (c.all[0] + 0.5) / (n_all + 0.5 * (n_different + 1))
    lower, logs = base[c.last[0]], np.log10(base)[word]
    node = np.arange(len(base))                               # the place of each context in its level
    contexts = np.concatenate([[word[c.counts[0] - 1]], word[:-1]])
    positions = np.arange(len(word))
    with tempfile.TemporaryFile() as file:
        for i, growth in enumerate(growths):
            context, last, n = c.context[i], c.last[i], c.all[i + 1]
            # The part of a context's probability that the shorter context deals out.
            followers = np.maximum(c.all[i], 1) ** growth
            rest = np.where(c.all[i] > 0, followers / (c.all[i] + followers), 1.0)
            smoothed = n / (c.all[i] + followers)[context] + rest[context] * lower
            kept = np.flatnonzero(n)
            kept = kept[np.lexsort((last[kept], node[context[kept]]))]
            n_contexts = int(node.max()) + 1
            level = Level(node[context[kept]], last[kept], n_contexts, len(base), file)
            backed = np.ones(n_contexts)
            backed[node[node >= 0]] = rest[node >= 0]
            codes, backed = _codes(smoothed[kept], file), _codes(backed, file)
            found = level.find(contexts, word[positions])
            seen, unseen = found >= 0, (found < 0) & (contexts >= 0)
            logs[positions[seen]] = codes[found[seen]] * -QUANTUM
            logs[positions[unseen]] -= backed[contexts[unseen]] * QUANTUM
            if i == 0:
                node = np.full(len(n), -1)
                node[kept] = np.arange(len(kept))
                lower, positions = smoothed[c.ending], c.later
                contexts = found[positions - 1]
    starts = np.cumsum(c.counts) - c.counts
    return pa.RecordBatch.from_arrays(
        [block["doc_ids"].values, block["held_out"].values, pa.array(c.counts, pa.int64()),
         pa.array(np.add.reduceat((c.all[0][word] > 0).astype(np.int64), starts), pa.int64()),
         pa.array(np.add.reduceat(np.log10(base)[word], starts)), pa.array(np.add.reduceat(logs, starts))],
        names=[f.split()[0] for f in SCORES.split(", ")])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per document: held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the documents that are not held out.  Tokens are the
    text's words, A-Z in lower case, and one end.  base_score is the log10
    probability under single-word counts alone, score that of the model, in which
    up to two words before a token count.  A null text is empty; it still has its
    end.  Repeated rows are scored, and learnt from, each."""
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", held_out.alias("held_out"), "text")
    blocks = rows.mapInArrow(_pack, "block long, doc_ids array<long>, held_out array<boolean>, texts binary")
    blocks = staged(blocks, "ngram_blocks")
    shards = blocks.count() // SHARD_BLOCKS + 1

    answers = staged(blocks.mapInArrow(_ask(shards), MESSAGES).groupBy("order", "shard").applyInArrow(_answer, ANSWER_COLUMNS),
                     "ngram_counts")
    sums = {r.order: r for r in answers.filter("block is null").groupBy("order").agg(
        F.sum("all").alias("all"), F.sum("different").alias("different"),
        *[F.sum(F.get("successors", F.lit(i))).alias(f"g{i}") for i in range(len(GROWTHS))]).collect()}
    n_all, n_different = (sums[1]["all"], sums[1].different) if sums else (0, 0)
    growths = [float(np.interp(sums[k + 1].different, [sums[k][f"g{i}"] for i in range(len(GROWTHS))], GROWTHS)) if k + 1 in sums else 0.0
               for k in (1, 2)]
    by_block = (answers.filter("block is not null").groupBy("block")
                .agg(F.collect_list(F.struct("order", "shard", "bytes_each", "counts")).alias("answers")))
    return (blocks.join(by_block, "block").mapInArrow(_score(shards, n_all, n_different, growths), SCORES)
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def score_held_out_fifth(docs: DataFrame) -> DataFrame:
    """Scores with every fifth document, by checksum of its id, held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_texts(docs, F.coalesce(fold == 1, F.lit(False)))
