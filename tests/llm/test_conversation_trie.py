"""The tree of shared openings against a plain one built from dictionaries."""

import collections
import hashlib
import random

import pytest

from ledgerlens.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long"
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _plain_tree(conversations):
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                     len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _gathered(rows):
    conversations = collections.defaultdict(list)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            conversations[conv].append((role or "", text or ""))
    return conversations


def _tree(spark, rows, shards):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(shards))
    try:
        sequences = conversation_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA))
        return sorted((tuple(r[c] for c in COLUMNS) for r in conversation_trie.prefix_tree(sequences).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_tree_equals_a_plain_one_however_it_is_sharded(spark, shards):
    # The turns are made up for the test.
    rng = random.Random(shards)
    rows = []
    for conv in range(120):
        same = conv % 3 == 0            # a third of the conversations are copies of one
        for turn in range(4 if same else rng.choice([1, 2, 5, 40])):
            text = "common" if same else rng.choice(["a", "b", "é", None, ""])
            rows.append((conv * 7, rng.choice([turn, turn, None]) if not same else turn, rng.choice(["user", None]) if not same else "user", text, 9))
    rows += rows[:6] + [(None, 0, "user", "belongs nowhere", 9)]
    assert _tree(spark, rows, shards) == _plain_tree(_gathered(rows))


def test_conversations_without_turns_are_members_of_the_root(spark):
    turn = (5, 0, "user", "hello", 0)
    one = conversation_trie.turn_sequences(spark.createDataFrame([turn], SCHEMA))
    empty = one.selectExpr("conv_id - 2 AS conv_id", "slice(turns, 1, 0) AS turns")
    got = sorted((tuple(r[c] for c in COLUMNS) for r in conversation_trie.prefix_tree(one.unionByName(empty)).collect()), key=str)
    assert got == _plain_tree({5: [("user", "hello")], 3: []})
    assert conversation_trie.prefix_tree(one.limit(0)).count() == 0
