"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie.  When a word leaves the trie, the longest pieces that
have been read are counted and a failure link leads to the place in the trie
where what is left of the word continues.  Links and counts are computed once,
so the work per word is linear in its length.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.words import text_slices


def read_vocabulary(path: str | None = None) -> tuple[set[bytes], set[bytes]]:
    """Pieces that begin a word and pieces that continue one, from a byte-level tokenizer file.

    ``path`` defaults to the byte-level vocabulary in the folder TOKENIZER_DIR.
    Every single byte is a piece in either place, so any word has a length."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    # Such files write printable Latin-1 characters as themselves and the other bytes as characters from 256 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in set(plain)]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    raw = {bytes(to_byte[c] for c in p) for p in pieces if all(c in to_byte for c in p)}
    single = {bytes([b]) for b in range(256)}
    return single | {p[1:] for p in raw if p[:1] == b" " and len(p) > 1}, single | {p for p in raw if p[:1] != b" "}


class PieceCounter:
    """The automaton: sorted edges, and per state the failure link and the pieces that it or the word's end closes."""

    def __init__(self, first: set[bytes], later: set[bytes]):
        children: list[dict[int, int]] = [{}, {}]           # state 0 begins a word, state 1 continues it
        piece = [False, False]
        for root, pieces in ((0, first), (1, later)):
            for p in pieces:
                at = root
                for b in p:
                    if b not in children[at]:
                        children[at][b] = len(children)
                        children.append({})
                        piece.append(False)
                    at = children[at][b]
                piece[at] = True
        link, closes = [-1] * len(children), [0] * len(children)
        level = [0, 1]
        while level:
            deeper = []
            for u in level:
                for b, v in children[u].items():
                    deeper.append(v)
                    if piece[v]:
                        link[v], closes[v] = 1, 1
                        continue
                    # As every byte is a piece, some state on the way has a child for it.
                    z, n = link[u], closes[u]
                    while b not in children[z]:
                        n, z = n + closes[z], link[z]
                    link[v], closes[v] = children[z][b], n
            level = deeper
        ending = [0] * len(children)
        for v in range(2, len(children)):
            z = v
            while z != 1:
                ending[v], z = ending[v] + closes[z], link[z]
        edges = sorted((u << 8 | b, v) for u, kids in enumerate(children) for b, v in kids.items())
        self.edges, self.targets = (np.array(c, np.int32) for c in zip(*edges))
        self.link, self.closes, self.ending = (np.array(c, np.int32) for c in (link, closes, ending))

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word; all words advance together, a byte or a failure link at a time."""
        pieces = np.zeros(len(starts), np.int64)
        word, at, state = np.arange(len(starts)), starts.astype(np.int64), np.zeros(len(starts), np.int32)
        while len(word):
            keys = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.edges, keys), len(self.edges) - 1)
            moved = self.edges[edge] == keys
            stuck = ~moved
            pieces[word[stuck]] += self.closes[state[stuck]]
            state = np.where(moved, self.targets[edge], self.link[state])
            at = at + moved
            over = at == ends[word]
            if over.any():
                pieces[word[over]] += self.ending[state[over]]
                word, at, state = word[~over], at[~over], state[~over]
        return pieces


def _counts(counter: PieceCounter):
    def count(texts: pa.Array) -> pa.Array:
        n_words, n_tokens = [], []
        for s in text_slices(texts):
            # Each different word of a slice is counted once.
            _, first, which = np.unique(s.hashes(), return_index=True, return_inverse=True)
            pieces = counter.count(s.data, s.starts[first], s.ends[first])[which]
            upto = np.concatenate([[0], np.cumsum(pieces)])
            n_words.append(s.counts())
            n_tokens.append(np.diff(upto[s.row_words]))
        both = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n_words, n_tokens)]
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in both], names=["n_words", "n_tokens"])
    return count


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_words and n_tokens of every document.

    Words are cut at ASCII white space, which belongs to no token.  A null or
    empty text has no tokens.  The automaton grows with the vocabulary alone."""
    counter = PieceCounter(*read_vocabulary(vocabulary))
    result = F.arrow_udf(_counts(counter), "n_words long, n_tokens long").asNondeterministic()
    return docs.select("doc_id", result(F.col("text")).alias("c")).select("doc_id", "c.*")
