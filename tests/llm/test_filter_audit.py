"""The filter audit against a plain simulation of every order on small rows."""

import collections
import itertools
import random
import re

from ledgerlens.llm import filter_audit

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SCHEMA = "doc_id long, text string, lang string, part string, filter string"
LABELS = "doc_id long, quality int, toxic int"


def _fails(text, doc_id, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, failed in zip("ABCDE", (
        len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        re.search(r"[#$%&*|]", text), doc_id is not None and first.get(text, doc_id) < doc_id)) if failed}


def _simulated(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, toxic in labels if toxic == 1 and i is not None}
    docs = [(i, lang or "", _fails(text or "", i, first)) for i, text, lang, *_ in rows]
    out = collections.defaultdict(lambda: dict.fromkeys(COUNTS, 0))
    for part in {d[1] for d in docs}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [d for d in docs if d[1] == part]
            for step, name in enumerate(order, 1):
                row = out[part, order, step]
                gone = [d for d in left if name in d[2]]
                left = [d for d in left if name not in d[2]]
                failing = [d for d in docs if d[1] == part and name in d[2]]
                row.update(kept=len(left), removed=len(gone), redundant=len(failing) - len(gone),
                           unique_fails=sum(d[2] == {name} for d in failing),
                           good_lost=sum(d[0] in good for d in gone), toxic_lost=sum(d[0] in toxic for d in gone))
        for name in "ABCDE":
            total = sum(r["removed"] for (p, o, s), r in out.items() if p == part and o[s - 1] == name)
            for (p, o, s), r in out.items():
                if p == part and o[s - 1] == name:
                    r["shapley"] = total
    return dict(out)


def _rows(n, seed):
    rng = random.Random(seed)
    texts = [None, "", "short", "LOUD WORDS", "é" * 30]
    for _ in range(n):
        words = [rng.choice(["word", "Word", "LOUD", "x#", "é"]) + str(rng.randrange(200)) * rng.randint(0, 1) for _ in range(rng.choice([20, 130]))]
        texts.append(" ".join(words))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), "a", "b") for i in range(2 * n)]
    return rows + rows[:5] + [(3, "another text under an id that exists", "en", "a", "b"), (None, texts[2], "en", "a", "b"), (None, texts[2], "de", "a", "b")]


def test_every_order_matches_a_simulation(spark):
    rows = _rows(60, 4)
    labels = [(i, i % 2, i % 5 == 0) for i in range(0, 120, 3)] + [(0, 0, 1), (3, None, None), (None, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    result = filter_audit.interactions(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS)).collect()
    got = {(r.part, r.filter_order, r.step): {c: r[c] for c in COUNTS} for r in result}
    assert len(got) == len(result) == 3 * 600
    assert got == _simulated(rows, labels)


def test_an_empty_table_has_no_parts(spark):
    assert filter_audit.interactions(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], LABELS)).count() == 0


def test_a_part_that_loses_nothing_still_has_all_rows(spark):
    text = " ".join(f"word{i}" for i in range(120))
    docs = spark.createDataFrame([(1, text, "en", "", "")], SCHEMA)
    rows = filter_audit.interactions(docs, spark.createDataFrame([], LABELS)).collect()
    assert len(rows) == 600 and {(r.kept, r.removed, r.redundant, r.shapley) for r in rows} == {(1, 0, 0, 0)}
