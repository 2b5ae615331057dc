"""Operators that compare or divide whole corpora, against brute force on small rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import decontamination, jaccard_join, mixing, ngram_model, repeated_passages, sharding

WORD = r"[^\x20\x09-\x0D]+"


def _prose(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n)]


def _corpus():
    base, other = _prose(1, 200), _prose(2, 300)
    near = base[:90] + ["changed"] + base[91:]
    return [None, "", "two words", "two words", " ".join(base), " ".join(near), " ".join(base), " ".join(other),
            " ".join(_prose(3, 40) + base[20:90] + _prose(4, 30)), " ".join(other[:120] + _prose(5, 100))]


def test_similar_texts_share_a_class(documents):
    rows = {r.doc_id: (r.class_id, r.n_links, r.n_texts) for r in jaccard_join.join_similar(documents(_corpus())).collect()}
    assert rows == {0: (0, 0, 0), 1: (1, 0, 0), 2: (2, 1, 0), 3: (2, 1, 0), 4: (4, 2, 1), 5: (4, 2, 1), 6: (4, 2, 1),
                    7: (7, 0, 0), 8: (8, 0, 0), 9: (9, 0, 0)}
    assert sorted(r.doc_id for r in jaccard_join.one_of_each(documents(_corpus())).collect()) == [0, 1, 2, 4, 7, 8, 9]


def test_repeated_rows_count_as_copies_and_leave_one(documents):
    docs = documents(_corpus())
    docs = docs.unionByName(docs.filter("doc_id in (0, 2, 4, 5, 7)"))
    rows = {(r.doc_id, r.class_id, r.n_links, r.n_texts) for r in jaccard_join.join_similar(docs).collect()}
    assert rows == {(0, 0, 0, 0), (1, 1, 0, 0), (2, 2, 2, 0), (3, 2, 2, 0), (4, 4, 4, 1), (5, 4, 4, 1), (6, 4, 4, 1),
                    (7, 7, 1, 0), (8, 8, 0, 0), (9, 9, 0, 0)}
    assert sorted(r.doc_id for r in jaccard_join.one_of_each(docs).collect()) == [0, 1, 2, 4, 7, 8, 9]


def test_a_pair_is_dropped_only_when_it_hardly_can_be_similar():
    assert jaccard_join.least_matches(32, 0.8, 1e-5) < 0.8 * 32
    assert jaccard_join.least_matches(128, 0.8, 1e-5) > jaccard_join.least_matches(32, 0.8, 1e-5)


def test_repeated_passages_equal_brute_force(documents):
    texts, first, expected = _corpus(), {}, {}
    for i, text in enumerate(texts):
        words, gone = re.findall(WORD, text or ""), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeated_passages.without_repeats(documents(texts)).collect()}
    assert got == expected


def test_benchmark_windows_are_found_exactly(spark, documents):
    item = _prose(9, 25)
    items = spark.createDataFrame([(7, " ".join(item)), (8, "Short Item"), (9, None), (None, "two words"), (10, "")],
                                  "item_id long, text string")
    texts = [None, "", "a " + ", ".join(item[3:15]).upper() + " b", " ".join(item[:9]), "a short-item here", "nothing"]
    rows = [(r.n_words, r.n_hit, r.n_items, r.contaminated)
            for r in decontamination.contamination(documents(texts), items).orderBy("doc_id").collect()]
    assert rows == [(0, 0, 0, False), (0, 0, 0, False), (14, 12, 1, True), (9, 0, 0, False), (4, 2, 1, True), (1, 0, 0, False)]
    assert decontamination.clean(documents(texts), items).count() == 4
    assert decontamination.clean(documents(texts), items.limit(0)).count() == 6
    unnamed = documents(texts).withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.n_hit for r in decontamination.contamination(unnamed, items).collect()) == [0, 0, 0, 0, 2, 12]
    assert decontamination.clean(unnamed, items).count() == 4


def test_benchmark_hits_match_brute_force(spark, documents):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choices(["on", "the", "The", "tree", "grows", "é"], [9, 9, 3, 2, 1, 1], k=n))
    items = [(i if i % 4 else None, text(rng.choice([0, 3, 9, 10, 14]))) for i in range(24)] + [(1, None), (None, None)]
    items += items[:3]
    texts = [text(rng.choice([0, 5, 40, 300])) for _ in range(40)]
    texts += [f"{text(5)} {t} {text(5)}" for _, t in items if t]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    rows = {r.doc_id: r for r in decontamination.contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(rows) == len(texts) and sum(r.contaminated for r in rows.values()) > 20
    for i, t in enumerate(texts):
        doc, hit, found = words(t), set(), set()
        for item_id, item in items:
            item = words(item)
            for window in {tuple(item[a:a + 10]) for a in range(max(len(item) - 9, 1))} if item else ():
                for at in range(len(doc) - len(window) + 1):
                    if tuple(doc[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        found |= {str(item_id)} - {"None"}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (rows[i].n_words, rows[i].n_hit, rows[i].n_items, rows[i].items_sha256) == (len(doc), len(hit), len(found), digest)


def test_intermediate_tables_do_not_collide_in_resumable_runs(spark, documents):
    spark.conf.set("spark.ledgerlens.runId", "daily")
    try:
        texts = [" ".join(_prose(i % 3, 30)) for i in range(6)]
        for _ in range(2):
            assert jaccard_join.join_similar(documents(texts)).count() == sharding.sharded(documents(texts)).count() == 6
    finally:
        spark.conf.unset("spark.ledgerlens.runId")


def test_mix_meets_its_targets(documents):
    texts = [(" ".join(_prose(i, 20 + i % 13)), s) for i in range(400) for s in ("a", "b", "c", None)][:1500] + [(None, "empty")]
    rows = mixing.mix(documents(texts)).collect()
    assert len(rows) == len(texts)
    taken, target, size = collections.Counter(), {}, {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert math.isclose(sum(target.values()), 1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= 2 for s in target)
    assert sorted(rows) == sorted(mixing.mix(documents(texts).repartition(5)).collect())


def test_shards_are_even_and_numbered_without_gaps(documents):
    texts = [(" ".join(_prose(i, 5 + i % 60)), f"s{i % 3}") for i in range(1200)] + [None, ""]
    rows = sharding.shard_manifest(documents(texts), 7).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    sizes = [sum(r.size for r in s) for s in shards.values()]
    assert len(rows) == len(texts) and sorted(shards) == list(range(7))
    assert max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())


def test_scores_equal_the_model_written_out(documents):
    texts = _corpus() + [" ".join(random.Random(i).choices("abcdE", k=60)) for i in range(12)]
    tokens = [[w.lower() for w in re.findall(WORD, t or "")] + [None] for t in texts]
    counts, follow = collections.Counter(), collections.defaultdict(set)
    for i, t in enumerate(tokens):
        if i % 3:
            for k, w in enumerate(t):
                before = ([None] + t)[max(k - 1, 0):k + 1]
                for n in range(len(before) + 1):
                    context = tuple(before[len(before) - n:])
                    counts[context + (w,)] += 1
                    follow[context].add(w)
    n, v = sum(c for k, c in counts.items() if len(k) == 1), len(follow[()])
    base = lambda w: (counts[w,] + 0.5) / (n + 0.5 * (v + 1))

    seen = [[c for k, c in counts.items() if len(k) == size] for size in (1, 2, 3)]
    growth = {}
    for size in (1, 2):
        sums = [sum(c ** g for c in seen[size - 1]) for g in ngram_model.GROWTHS]
        growth[size] = np.interp(len(seen[size]), sums, ngram_model.GROWTHS)

    def model(context, w):
        if not context:
            return base(w)
        n = counts[context]
        different = n ** growth[len(context)]
        return (counts[context + (w,)] + different * model(context[1:], w)) / (n + different) if n else model(context[1:], w)

    # In one block, and in blocks of a few documents that share the counts.
    for blocks in (1, 7):
        docs = documents(texts).repartition(blocks)
        rows = ngram_model.score_texts(docs, F.col("doc_id") % 3 == 0).collect()
        assert len(rows) == len(texts)
        for r in rows:
            t = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[w,] > 0 for w in t), n)
            assert math.isclose(r.base_score, sum(math.log10(base(w)) for w in t), rel_tol=1e-9)
            want = sum(math.log10(model(tuple(([None] + t)[max(k - 1, 0):k + 1]), w)) for k, w in enumerate(t))
            assert abs(r.score - want) <= ngram_model.QUANTUM * len(t)


def test_pipeline_stages_keep_the_columns_of_documents(spark, sf_small):
    docs = corpus_pipeline.read(spark, sf_small, "documents")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf_small), "test_stage")
        assert docs.columns == columns and docs.count() > 0
    assert set(corpus_pipeline.assign_shards(spark, docs, sf_small).columns) == {*columns, "shard"}
