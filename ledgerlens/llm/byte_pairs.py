"""Byte-level BPE by dynamic programming over prefixes.

BPE merges pairs of neighbouring tokens in the order of their ranks.  For every
prefix of a byte string, its encoding ends in one certain token, so an encoding
is fully described by one token per byte: the last one of the prefix that ends
there.  A token may follow another one exactly if merging would never have
crossed the border between them, which depends on these two alone.  So the last
token of a prefix is the one that matches its end and may follow the last token
of the prefix before it.

Stored last tokens stay right whatever comes later.  An append goes on from
them, and an edit recomputes only the pieces that it touches.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

#: Cuts a text into the pieces that are encoded separately; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: How far the pattern looks beyond a piece's start (the longest contraction) and beyond its end.
SEES_FROM_START, SEES_FROM_END = 3, 1
#: Pieces that are encoded at once, and different pieces whose ids are remembered.
BLOCK_PIECES, REMEMBERED = 1 << 18, 1 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank per line.

    ``path`` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _merged(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The parts of a token just before the last merge that forms it."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        best = min(joined)
        if best == len(ranks):
            break
        at = joined.index(best)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class BytePairs:
    """A vocabulary with the tables that encode many byte strings at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.whole = ranks
        size = max(ranks.values()) + 1
        # Both halves of every token, and when merging forms it (-1: single bytes are there from the start).
        self.left, self.right, self.formed = (np.full(size, -1, np.int64) for _ in range(3))
        self.length = np.zeros(size, np.int64)
        pairs, reachable = [], []
        for token, rank in ranks.items():
            self.length[rank] = len(token)
            parts = _merged(token, ranks)
            if len(parts) == 2:
                a, b = ranks[parts[0]], ranks[parts[1]]
                self.left[rank], self.right[rank], self.formed[rank] = a, b, rank
                pairs.append((a * size + b, rank))
            if len(parts) <= 2:      # merging never ends in any other token
                reachable.append(token)
        self.size = size
        pairs.sort()
        self.pairs, self.pair_ranks = (np.array(c, np.int64) for c in zip(*pairs)) if pairs else (np.zeros(1, np.int64) - 1,) * 2
        self._build_trie(reachable)
        self._known: dict[str, tuple[int, ...]] = {}

    def _build_trie(self, tokens: Iterable[bytes]) -> None:
        states, edges, token_of = 1, {}, [-1]
        for token in tokens:
            at = 0
            for byte in token:
                key = at << 8 | byte
                if key not in edges:
                    edges[key] = states
                    states += 1
                    token_of.append(-1)
                at = edges[key]
            token_of[at] = self.whole[token]
        keys = sorted(edges)
        self.edges, self.targets = np.array(keys, np.int64), np.array([edges[k] for k in keys], np.int64)
        self.token_of = np.array(token_of, np.int64)

    def may_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether merging leaves the border between them alone.

        Undoes the merges on both sides, the latest first.  The tokens that meet
        at the border would have merged if their pair comes before the merge
        undone last; of equal ranks the leftmost pair comes first."""
        fits = np.ones(len(before), bool)
        pair = np.arange(len(before))
        until = np.full(len(before), self.size, np.int64)
        while len(pair):
            key = before * self.size + after
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            crossed = (self.pairs[at] == key) & (self.pair_ranks[at] < until)
            fits[pair[crossed]] = False
            undo_left = self.formed[before] > self.formed[after]
            latest = np.where(undo_left, self.formed[before], self.formed[after])
            on = ~crossed & (latest >= 0)
            pair, before, after, undo_left, latest = (x[on] for x in (pair, before, after, undo_left, latest))
            until = np.where(undo_left, latest, latest + 1)
            before, after = np.where(undo_left, self.right[before], before), np.where(undo_left, after, self.left[after])
        return fits

    def last_tokens(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    last: np.ndarray | None = None, done: np.ndarray | None = None) -> np.ndarray:
        """At each byte of each string data[start:end], the last token of the prefix that ends with it.

        With ``last`` and ``done``, the first ``done`` bytes of each string keep the tokens they have in ``last``."""
        last = np.full(len(data), -1, np.int64) if last is None else last.copy()
        done = np.zeros(len(starts), np.int64) if done is None else done
        # A token that ends behind the known prefix may begin inside it, as far back as the longest token.
        first = np.maximum(0, done - self.length.max())
        n = ends - starts - first
        string = np.repeat(np.arange(len(starts)), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[string]
        begin = starts[string] + offset
        at, state, which = begin.copy(), np.zeros(len(begin), np.int64), np.arange(len(begin))
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(which):
            key = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = self.edges[edge] == key
            which, at, state = which[on], at[on], self.targets[edge[on]]
            token = self.token_of[state]
            hit = (token >= 0) & (at >= starts[string[which]] + done[string[which]])
            found.append((which[hit], at[hit], token[hit]))
            at = at + 1
            more = at < ends[string[which]]
            which, at, state = which[more], at[more], state[more]
        if not found:
            return last
        which, at, token = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(offset[which], kind="stable")
        which, at, token = which[order], at[order], token[order]
        offsets = offset[which]
        cuts = np.flatnonzero(np.diff(offsets)) + 1
        for lo, hi in zip(chain([0], cuts), chain(cuts, [len(which)])):
            if lo == hi:
                continue
            upto, tokens = at[lo:hi], token[lo:hi]
            if offsets[lo]:
                fits = self.may_follow(last[begin[which[lo:hi]] - 1], tokens)
                upto, tokens = upto[fits], tokens[fits]
            last[upto] = tokens
        return last

    def read_back(self, last: np.ndarray, start: int, end: int) -> list[int]:
        """The encoding of the bytes from ``start`` to ``end`` by their last tokens."""
        ids = []
        while end > start:
            ids.append(int(last[end - 1]))
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def remember(self, pieces: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Ids of all ``pieces``; each different one is encoded once."""
        if len(self._known) > REMEMBERED:
            self._known = {}
        fresh = list(set(pieces).difference(self._known))
        raw = [p.encode() for p in fresh]
        rest = []
        for i, piece in enumerate(raw):
            if piece in self.whole:     # a piece that is a token is never taken apart
                self._known[fresh[i]] = (self.whole[piece],)
            else:
                rest.append(i)
        ends = np.cumsum([len(raw[i]) for i in rest], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if rest else ends
        last = self.last_tokens(np.frombuffer(b"".join(raw[i] for i in rest), np.uint8), starts, ends).tolist()
        length = self.length.tolist()
        for i, start, end in zip(rest, starts.tolist(), ends.tolist()):
            ids = []
            while end > start:
                ids.append(last[end - 1])
                end -= length[ids[-1]]
            self._known[fresh[i]] = tuple(reversed(ids))
        return self._known

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_PIECE = regex.compile(SPLIT_PATTERN)


class EncodedText:
    """A text with the last token of every prefix of each piece, ready for appends and edits."""

    def __init__(self, vocabulary: BytePairs, text: str = ""):
        self.vocabulary, self.text = vocabulary, ""
        self.pieces: list[tuple[int, bytes, np.ndarray]] = []      # first character, bytes, last tokens
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Puts ``new`` in place of the characters from ``start`` to ``end``.

        Pieces that end before the pattern could see the change are kept, and so
        are all pieces after the first later cut that old and new text share."""
        old, grown = self.pieces, len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        keep = 0
        while keep < len(old):
            begins = old[keep][0]
            ends = begins + len(old[keep][1].decode())
            if max(ends + SEES_FROM_END, begins + SEES_FROM_START) > start:
                break
            keep += 1
        later = {begins + grown: i for i, (begins, _, _) in enumerate(old) if i >= keep and begins >= end}
        at = old[keep][0] if keep < len(old) else min(start, self._end(old))
        before = {begins: (raw, last) for begins, raw, last in old[keep:] if begins < end or begins == at}
        fresh, tail = [], []
        for match in _PIECE.finditer(self.text, at):
            if match.start() in later and match.start() >= start + len(new):
                tail = [(begins + grown, raw, last) for begins, raw, last in old[later[match.start()]:]]
                break
            fresh.append(self._encoded(match.start(), match[0].encode(), before.get(match.start())))
        self.pieces = old[:keep] + fresh + tail

    @staticmethod
    def _end(pieces) -> int:
        return pieces[-1][0] + len(pieces[-1][1].decode()) if pieces else 0

    def _encoded(self, begins: int, raw: bytes, before) -> tuple[int, bytes, np.ndarray]:
        """One piece; the bytes that it shares with the piece that began there before keep their last tokens."""
        data, last, shared = np.frombuffer(raw, np.uint8), np.full(len(raw), -1, np.int64), 0
        if before is not None:
            shared = len(os.path.commonprefix([raw, before[0]]))
            last[:shared] = before[1][:shared]
        spans = (np.array([x], np.int64) for x in (0, len(raw)))
        return begins, raw, self.vocabulary.last_tokens(data, *spans, last, np.array([shared], np.int64))

    def ids(self) -> list[int]:
        whole = self.vocabulary.whole
        return list(chain.from_iterable(
            [whole[raw]] if raw in whole else self.vocabulary.read_back(last, 0, len(raw)) for _, raw, last in self.pieces))


def _blocks(vocabulary: BytePairs, texts: Iterable[str | None]) -> Iterator[tuple[int, list[int]]]:
    """Row number and ids, of a whole text or, if it is long, of one part of it after another."""
    waiting, n = [], 0

    def encoded():
        known = vocabulary.remember(chain.from_iterable(pieces for _, pieces in waiting))
        for row, pieces in waiting:
            yield row, list(chain.from_iterable(map(known.__getitem__, pieces)))

    for row, text in enumerate(texts):
        pieces = (m[0] for m in _PIECE.finditer(text or ""))
        while block := list(islice(pieces, BLOCK_PIECES)):
            waiting.append((row, block))
            n += len(block)
            if n >= BLOCK_PIECES:
                yield from encoded()
                waiting, n = [], 0
    yield from encoded()


def encode(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of the whole text; a null or empty text has none.

    Other columns stay as they are; a column named ids is replaced."""
    vocabulary = BytePairs(read_ranks(ranks))

    def ids(texts: pa.Array) -> pa.Array:
        rows: list[list[int]] = [[] for _ in range(len(texts))]
        for row, part in _blocks(vocabulary, (t.as_py() for t in texts)):
            rows[row].extend(part)
        return pa.array(rows, pa.list_(pa.int32()))

    return docs.withColumn("ids", F.arrow_udf(ids, "array<int>")(F.col("text")))


def encoding_digest(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id, n_tokens, the SHA-256 of the comma-joined ids and that of the bytes that they decode to.

    One row per row of ``docs``, repeated ones included.  A null text counts as
    empty.  Long texts are encoded and hashed part by part."""
    vocabulary = BytePairs(read_ranks(ranks))
    numbers = {i: str(i) for i in vocabulary.tokens}

    def digest(texts: pa.Array) -> pa.Array:
        counts = [0] * len(texts)
        hashes = [(hashlib.sha256(), hashlib.sha256()) for _ in counts]
        for row, part in _blocks(vocabulary, (t.as_py() for t in texts)):
            ids, decoded = hashes[row]
            ids.update(("," * bool(counts[row]) + ",".join(map(numbers.__getitem__, part))).encode())
            decoded.update(vocabulary.decode(part))
            counts[row] += len(part)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), *(pa.array([h[i].hexdigest() for h in hashes], pa.string()) for i in (0, 1))],
            names=["n_tokens", "ids_sha256", "decoded_sha256"])

    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", F.arrow_udf(digest, kind)(F.col("text")).alias("e")).select("doc_id", "e.*")
