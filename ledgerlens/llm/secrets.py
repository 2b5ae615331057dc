"""Secrets in document texts, found through a trigram index.

Every rule is a regular expression.  The literal strings that each match must
contain give a Boolean query over trigrams; documents whose postings satisfy it
are candidates and only they are searched with the expression.  A rule without
mandatory trigrams, such as a run of hexadecimal digits, searches every text.
The index ignores the case of A-Z, so it never misses a match.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.staging import staged
from ledgerlens.llm.words import text_slices


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when the group ``measured`` has ``least`` characters; they begin with the group ``first``."""

    kind: str
    pattern: str
    measured: int = 0
    least: int = 0
    first: int = 0


BASE = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
#: Further credentials with a recognisable form.
KNOWN_FORMS = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    # Each run of scheme characters is read once, from its start, so long texts take linear time.
    Rule("url_login", r"(?<![A-Za-z0-9+.-])[0-9+.-]*+([A-Za-z])[A-Za-z0-9+.-]*+://[^\s/:@]*+:[^\s/:@]++@", first=1),
    Rule("bearer", r"[Bb]earer [A-Za-z0-9._~+/-]{20,}=*"),
)
RULES = BASE + KNOWN_FORMS
#: Most strings that one part of an expression is spelled out to.
MOST_SPELLINGS = 32


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What every match contains: all clauses hold, a clause holds when one of its trigram sets is complete.

    Literals, small classes, options and branches are spelled out side by side;
    anything else ends the strings that are being spelled."""
    clauses: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        if all(len(s) >= 3 for s in strings):
            clauses.append({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})

    def spelled(part) -> set[str] | None:
        """All strings that ``part`` can match, if they are few."""
        op, arg = str(part[0]), part[1]
        if op == "LITERAL":
            return {chr(arg).lower()} if arg < 128 else None
        if op == "IN" and all(str(o) == "LITERAL" and a < 128 for o, a in arg):
            return {chr(a).lower() for _, a in arg}
        if op == "SUBPATTERN":
            return product(arg[3])
        if op == "BRANCH":
            ways = [product(way) for way in arg[1]]
            return None if None in ways else set().union(*ways)
        if op == "MAX_REPEAT" and arg[1] <= 1:
            once = product(arg[2])
            return once and once | ({""} if arg[0] == 0 else set())
        return None

    def product(parts) -> set[str] | None:
        strings = {""}
        for part in parts:
            more = spelled(part)
            if more is None or len(strings) * len(more) > MOST_SPELLINGS:
                return None
            strings = {a + b for a, b in itertools.product(strings, more)}
        return strings

    strings = {""}
    for part in re._parser.parse(pattern):
        more = spelled(part)
        if more is not None and len(strings) * len(more) <= MOST_SPELLINGS:
            strings = {a + b for a, b in itertools.product(strings, more)}
        else:
            close(strings)
            strings = more or {""}
    close(strings)
    return clauses


def _present(wanted: list[str]):
    """A function that lists which of the ``wanted`` trigrams each text has."""
    def present(texts: pa.Array) -> pa.Array:
        numbers = np.zeros(1 << 21, np.int16)
        for i, t in enumerate(wanted):
            numbers[ord(t[0]) << 14 | ord(t[1]) << 7 | ord(t[2])] = i + 1
        rows, found = [], []
        for s in text_slices(texts):
            data = s.data + (((s.data >= 65) & (s.data <= 90)).view(np.uint8) << 5)
            d = (data & 127).astype(np.int32)
            codes = numbers[d[:-2] << 14 | d[1:-1] << 7 | d[2:]]
            at = np.flatnonzero(codes)
            at = at[(data[at] < 128) & (data[at + 1] < 128) & (data[at + 2] < 128)]
            row = np.searchsorted(s.offsets, at, side="right") - 1
            whole = at + 3 <= s.offsets[row + 1]
            pairs = np.unique((row[whole] + s.first_row) * 32768 + codes[at[whole]])
            rows.append(pairs // 32768)
            found.append(pairs % 32768 - 1)
        rows = np.concatenate(rows) if rows else np.zeros(0, np.int64)
        names = pa.array(wanted, pa.string()).take(pa.array(np.concatenate(found) if found else [], pa.int64()))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32()), names)
    return present


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and ``kinds``: the rules whose trigram query the document's postings satisfy."""
    needs = [(r.kind, c, a, t) for r in rules for c, clause in enumerate(trigram_query(r.pattern))
             for a, alternative in enumerate(clause) for t in alternative]
    terms = docs.sparkSession.createDataFrame(needs, "kind string, clause int, way int, trigram string")
    size = terms.groupBy("kind", "clause", "way").agg(F.count("*").alias("size"))
    clauses = terms.groupBy("kind").agg(F.count_distinct("clause").alias("clauses"))
    present = F.arrow_udf(_present(sorted({n[3] for n in needs})), "array<string>")
    postings = staged(docs.select("doc_id", F.explode(present("text")).alias("trigram")), "trigram_postings")
    # The three tables of the queries have one row per trigram of a rule.
    return (postings.join(F.broadcast(terms), "trigram").groupBy("doc_id", "kind", "clause", "way")
            .agg(F.count_distinct("trigram").alias("size"))
            .join(F.broadcast(size), ["kind", "clause", "way", "size"])
            .groupBy("doc_id", "kind").agg(F.count_distinct("clause").alias("clauses"))
            .join(F.broadcast(clauses), ["kind", "clauses"])
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _search(rules: tuple[Rule, ...]):
    always = {r.kind for r in rules if not trigram_query(r.pattern)}

    def search(texts: pa.Array, kinds: pa.Array) -> pa.Array:
        compiled = [(i, r, re.compile(r.pattern, re.ASCII)) for i, r in enumerate(rules)]
        spans = []
        for text, some in zip(texts.to_pylist(), kinds.to_pylist()):
            found = [(m.start(r.first), i, m.end()) for i, r, pattern in compiled
                     if text and (r.kind in always or some and r.kind in some)
                     for m in pattern.finditer(text) if m.end(r.measured) - m.start(r.measured) >= r.least]
            spans.append([{"kind": rules[i].kind, "start": a, "end": b} for a, i, b in sorted(found)])
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
    return search


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in code points) of every document, by start, then in the rules' order.

    Matches of one rule do not overlap.  A null text has none.  Documents without an id are searched like all others."""
    found = staged(candidates(docs, rules).distinct(), "secret_candidates").withColumnRenamed("doc_id", "candidate")
    marked = docs.select("doc_id", "text").join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    spans = F.arrow_udf(_search(rules), "array<struct<kind:string,start:long,end:long>>").asNondeterministic()
    return marked.select("doc_id", spans("text", "kinds").alias("spans"))


def secret_digest(docs: DataFrame) -> DataFrame:
    """Counts of the three base kinds, a digest of their spans and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return find_secrets(docs).select(
        "doc_id", *[F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE],
        F.sha2(joined(of(*[r.kind for r in BASE])), 256).alias("base_sha256"), joined("spans").alias("spans"))
