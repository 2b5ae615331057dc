"""Quality filtering by weak supervision.

Each rule looks at one measure of a document and votes good, bad or abstains.
No rule decides alone: expectation-maximisation over the vote patterns of all
documents estimates how often each rule votes which way on good and on bad
documents, and a document is kept when its posterior probability of being good
is high enough.  Only pattern counts reach the driver, at most 3 to the number
of rules, however many documents there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.words import mix, text_slices, window_hashes

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_LETTERS_DIGITS = np.array([chr(b).isalnum() for b in range(256)])
REPEAT_WINDOW = 5

#: name, measure, vote bad from (inclusive), vote good up to (inclusive); between them the rule abstains.
RULES = [
    ("symbols", "symbol_share", 0.15, 0.01),
    ("marks", "mark_share", 0.15, 0.12),
    ("exclamations", "exclamation_share", 0.2, 0.01),
    ("capitals", "capital_share", 0.5, 0.1),
    ("repeated_windows", "repeat_share", 0.2, 0.05),
    ("repeated_lines", "dup_line_share", 0.5, 0.1),
    ("stutter", "stutter_share", 0.3, 0.05),
    ("single_word", "top_word_share", 0.3, 0.15),
    ("long_words", "mean_word_chars", 12.0, 9.0),
]
FEATURES = pa.struct([(n, pa.int64()) for n in
                      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                     + [("votes", pa.string())])
FEATURES_DDL = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, votes string")
#: Prior observations that keep a rule's estimated rates away from 0 and 1.
SMOOTHING = 1.0


def _repeat_words(s, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Words per row inside windows of five words that occur twice or more in the row."""
    begins = s.window_starts(REPEAT_WINDOW)
    if not len(begins):
        return np.zeros(s.n_rows, np.int64)
    keys = window_hashes(hashes, REPEAT_WINDOW)[begins] ^ mix(rows[begins].astype(np.uint64))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(s.n_rows, np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    steps = np.zeros(len(rows) + 1, np.int64)
    hit = begins[twice[at] == keys]
    np.add.at(steps, hit, 1)
    np.add.at(steps, hit + REPEAT_WINDOW, -1)
    return np.bincount(rows[np.cumsum(steps)[:-1] > 0], minlength=s.n_rows)


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``flags`` are set in each row's bytes."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _line_counts(data: bytes) -> tuple[int, int]:
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _top_word(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """How often each row's most frequent word occurs in it."""
    top = np.zeros(n_rows, np.int64)
    if len(rows):
        keys = np.sort(hashes >> np.uint64(24) | rows.astype(np.uint64) << np.uint64(40))
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        np.maximum.at(top, (keys[first] >> np.uint64(40)).astype(np.int64), np.diff(first, append=len(keys)))
    return top


def measure(texts: pa.Array) -> pa.Array:
    """Counts of every text and the rules' votes on it, one character per rule: + good, - bad, 0 abstains.

    A null text counts as empty; on a text without words every rule abstains."""
    parts = []
    for s in text_slices(texts):
        data, offsets = s.data, s.offsets
        words, hashes, rows = s.counts(), s.hashes(), s.row_of_word()
        chars = _per_row((data & 0xC0 != 0x80) & (data != 32) & ((data < 9) | (data > 13)), offsets)
        symbols = _per_row(np.isin(data, SYMBOLS, kind="table"), offsets)
        raw = data.tobytes()
        lines = np.array([_line_counts(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], np.int64).reshape(-1, 2)
        repeats = _repeat_words(s, hashes, rows)
        upper = _per_row((data >= 65) & (data <= 90), offsets)
        lower = _per_row((data >= 97) & (data <= 122), offsets)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
        stutters = np.bincount(rows[again], minlength=s.n_rows)
        marks = _per_row((data > 32) & (data < 127) & ~_LETTERS_DIGITS[data], offsets)
        some = np.maximum(words, 1)
        measures = {
            "symbol_share": symbols / some,
            "mark_share": marks / np.maximum(chars, 1),
            "exclamation_share": _per_row(data == 33, offsets) / some,
            "capital_share": upper / np.maximum(upper + lower, 1),
            "repeat_share": repeats / some,
            "dup_line_share": lines[:, 1] / np.maximum(lines[:, 0], 1),
            "stutter_share": stutters / some,
            # In a short text any word makes up a large share.
            "top_word_share": np.where(words >= 20, _top_word(hashes, rows, s.n_rows) / some, 0.2),
            "mean_word_chars": chars / some,
        }
        votes = np.stack([np.where(measures[m] >= bad, ord("-"), np.where(measures[m] <= good, ord("+"), ord("0")))
                          for _, m, bad, good in RULES], axis=1).astype(np.uint8)
        votes[words == 0] = ord("0")
        text = votes.tobytes().decode()
        parts.append((words, chars, symbols, lines[:, 1], repeats,
                      [text[i:i + len(RULES)] for i in range(0, len(text), len(RULES))]))
    columns = [pa.array(np.concatenate(c) if parts and k < 5 else sum(c, []), FEATURES[k].type)
               for k, c in enumerate(zip(*parts))] if parts else [pa.array([], f.type) for f in FEATURES]
    return pa.StructArray.from_arrays(columns, fields=list(FEATURES))


def posteriors(patterns: list[str], counts: list[int], rounds: int = 200) -> dict[str, float]:
    """Probability that a document with each vote pattern is good, by expectation-maximisation.

    The first guess calls a pattern bad when any rule votes bad; it only names the
    two classes, the rates then come from all documents."""
    if not patterns:
        return {}
    # Pattern, rule, vote good or bad; an abstaining rule has neither and so no say.
    chosen = np.array([[(v == "+", v == "-") for v in p] for p in patterns])
    weight = np.asarray(counts, float)
    good = np.where(chosen[:, :, 1].any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        share, logs = (weight @ good + 1) / (weight.sum() + 2), []
        for q, prior in ((good, share), (1 - good, 1 - share)):
            seen = np.einsum("p,prv->rv", weight * q, chosen) + SMOOTHING
            rates = seen / seen.sum(axis=1, keepdims=True)
            logs.append(np.log(prior) + (np.log(rates) * chosen).sum(axis=(1, 2)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        done, good = np.abs(new - good).max() < 1e-6, new
        if done:
            break
    return dict(zip(patterns, good.tolist()))


def _measured(text: str) -> Column:
    return F.arrow_udf(measure, FEATURES_DDL).asNondeterministic()(F.col(text).cast("string"))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def judge(docs: DataFrame, text: str = "text", into: str = "quality", threshold: float = 0.5) -> DataFrame:
    """``docs`` with a struct column ``into``: the counts, votes, ``base_failed``, ``p_good`` and ``kept``.

    A null or empty text has zero counts and fails.  Equal texts get equal
    verdicts.  Texts are read twice, once for the pattern counts and once for the
    verdicts, so the documents are never shuffled."""
    counts = docs.select(_measured(text).alias("m")).groupBy("m.votes").count().collect()
    by_pattern = posteriors([r["votes"] for r in counts], [r["count"] for r in counts])
    if not by_pattern:
        by_pattern = {"": 0.0}
    # At most 3 ** len(RULES) entries.
    lookup = F.from_json(F.lit("{" + ",".join(f'"{k}":{v!r}' for k, v in by_pattern.items()) + "}"), "map<string,double>")
    measured = docs.withColumn(into, _measured(text))
    failed = base_failed(F.col(f"{into}.n_words"), F.col(f"{into}.n_repeat_words"))
    p_good = F.element_at(lookup, F.col(f"{into}.votes"))
    return measured.withColumn(into, F.struct(f"{into}.*", failed.alias("base_failed"), p_good.alias("p_good"),
                                              (~failed & (p_good >= threshold)).alias("kept")))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, ``base_failed`` and ``kept`` of every document, with votes and posterior."""
    q = judge(docs.select("doc_id", "text"))
    return q.select("doc_id", *[F.col(f"quality.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "votes", "p_good")])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns."""
    judged = judge(docs, into="__quality")
    return judged.filter("__quality.kept").drop("__quality")
