"""The tree of shared openings of conversations.

A node is a distinct sequence of first turns, and its members are the
conversations that begin with it.  Conversations are rows of turn digests and
are dealt to shards by ranges of their sequence, so a shard holds neighbouring
branches.  In a shard, padded matrices of turn numbers are sorted; where a
column or one before it changes from one row to the next, a node begins, and
every depth is aggregated over the stretches between such starts.

Only nodes on the path of a shard's first or last row can go on in another
shard.  Each shard hands these over in one row, and one pass over the shards in
order puts the parts together.  That pass reads two paths per shard, and of the
conversations only the ids of those that end on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.staging import staged

#: Turns per padded matrix; longer conversations go on in further matrices that hold only them.
BAND = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

TURNS = "array<struct<a: bigint, b: bigint, bytes: int>>"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: Parts of nodes that may go on in another shard; ``ends`` lists the conversations that end there, comma-joined.
OPEN = ("array<struct<a: bigint, b: bigint, bytes: int, conv_id: bigint, n_convs: bigint, n_children: bigint, "
        "n_leaves: bigint, saved_tokens: bigint, ends: binary>>")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns``: a digest and the UTF-8 bytes of each turn, in order.

    Turns stand in the order of their number (null first), rows of one number in
    that of role, then text.  A null role or text counts as empty, and repeated
    rows are turns of their own.  Rows without a conv_id belong to no
    conversation.  A conversation must fit in a row; its digests take 20 bytes a turn."""
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    # array_sort puts structs with a null field first, as the order of turns asks for.
    digest = F.transform("t", lambda t: F.struct(
        F.xxhash64(t.role, t.text).alias("a"), F.xxhash64(t.text, F.lit(1), t.role).alias("b"),
        F.octet_length(t.text).alias("bytes")))
    return ordered.select("conv_id", digest.cast(TURNS).alias("turns"))


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each digest's place among the different ones, in ascending order."""
    order = np.lexsort((b, a))
    new = np.ones(len(a), bool)
    new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
    number = np.empty(len(a), np.int64)
    number[order] = np.cumsum(new) - 1
    return number


def _padded(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, top: int) -> np.ndarray:
    """Turns top .. top + BAND of each conversation as a matrix, padded with -1."""
    column = np.arange(top, min(top + BAND, int(lengths.max(initial=0))))
    there = column < lengths[:, None]
    matrix = np.full(there.shape, -1, np.int64)
    matrix[there] = values[(starts[:, None] + column)[there]]
    return matrix


def _sorted(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv: np.ndarray) -> np.ndarray:
    """Order of the conversations by their turns, shorter ones first, and equal ones by conv_id."""
    after = np.zeros(len(conv), np.int64)       # rank of what follows the matrix at hand
    for top in range((int(lengths.max(initial=0)) - 1) // BAND * BAND, -1, -BAND):
        rows = np.flatnonzero(lengths > top)
        matrix = np.column_stack([_padded(values, starts[rows], lengths[rows], top), after[rows]])
        order = np.lexsort(matrix.T[::-1])
        new = np.ones(len(rows), np.int64)
        new[1:] = (matrix[order[1:]] != matrix[order[:-1]]).any(axis=1)
        after[rows[order]] = np.cumsum(new)
    return np.lexsort((conv, after))


def _levels(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv: np.ndarray) -> list[dict[str, np.ndarray]]:
    """The nodes of each depth over sorted conversations: first row, members, least conv_id and parent."""
    n = len(conv)
    levels = [{"row": np.zeros(1, np.int64), "n": np.array([n]), "conv": conv.min(keepdims=True), "parent": np.zeros(1, np.int64)}]
    node = np.zeros(n, np.int64)                # of each row, at the depth reached
    for top in range(0, int(lengths.max()), BAND):
        rows = np.flatnonzero(lengths > top)
        matrix = _padded(values, starts[rows], lengths[rows], top)
        change = np.ones(matrix.shape, bool)
        change[1:] = matrix[1:] != matrix[:-1]
        change[1:, 0] |= np.diff(node[rows]) != 0
        change = np.logical_or.accumulate(change, axis=1)
        for j in range(matrix.shape[1]):
            at = np.flatnonzero(change[:, j])
            on = matrix[at, j] >= 0             # padding begins no node
            levels.append({"row": rows[at[on]], "n": np.diff(np.append(at, len(rows)))[on],
                           "conv": np.minimum.reduceat(conv[rows], at)[on], "parent": node[rows[at[on]]]})
            alive = matrix[:, j] >= 0
            node[rows[alive]] = np.cumsum((change[:, j] & alive)[alive]) - 1
    return levels


def _per_parent(parent: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` by parent; children stand in the order of their parents."""
    upto = np.concatenate([[0], np.cumsum(values)])
    edge = np.searchsorted(parent, np.arange(n + 1))
    return upto[edge[1:]] - upto[edge[:-1]]


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _shard(conv: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray, size: np.ndarray):
    """Columns of the nodes that lie wholly inside the shard, the open nodes on the path of its first row,
    those that only the path of its last row has, and the depth of that path."""
    values, starts = _numbered(a, b), np.cumsum(lengths) - lengths
    order = _sorted(values, starts, lengths, conv)
    conv, lengths, starts = conv[order], lengths[order], starts[order]
    levels = _levels(values, starts, lengths, conv)
    for depth, level in enumerate(levels):
        # The last row's node is the last one of its depth.
        level["open"] = (level["row"] == 0) | (level["row"] + level["n"] == len(conv))
    closed, first, last, below = [], [], [], None
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        rows, n, is_open, count = level["row"], level["n"], level["open"], len(level["row"])
        turn = starts[rows] + depth - 1
        each = size[turn] if depth else np.zeros(1, np.int64)
        children = leaves = saved = np.zeros(count, np.int64)
        if below is not None:
            # What open children save and how many leaves they have is known only once their parts are together.
            children, leaves, saved = (_per_parent(below["parent"], x * ~below["open"], count)
                                       for x in (np.ones(len(below["row"]), np.int64), below["leaves"], below["saved"]))
        level["leaves"] = np.where(~is_open & (children == 0), 1, leaves)
        level["saved"] = saved + np.where(is_open, 0, (n - 1) * each)
        # Conversations that end in a node are its first rows.
        upto = np.concatenate([[0], np.cumsum(lengths == depth)])
        ends = upto[rows + n] - upto[rows]
        for i in np.flatnonzero(is_open).tolist():
            part = {"a": int(a[turn[i]]) if depth else 0, "b": int(b[turn[i]]) if depth else 0, "bytes": int(each[i]),
                    "conv_id": int(level["conv"][i]), "n_convs": int(n[i]), "n_children": int(children[i]),
                    "n_leaves": int(level["leaves"][i]), "saved_tokens": int(level["saved"][i]),
                    "ends": _joined(conv[rows[i]:rows[i] + ends[i]])}
            (last if rows[i] else first).append(part)
        inside = np.flatnonzero(~is_open)
        if len(inside):
            parent, above = level["parent"][inside], levels[depth - 1]
            digests = [hashlib.sha256(_joined(conv[r:r + e])).hexdigest() if e else NO_ENDS
                       for r, e in zip(rows[inside].tolist(), ends[inside].tolist())]
            place = np.where(above["row"][parent] == 0, depth - 1, -depth)
            closed.append([level["conv"][inside], np.full(len(inside), depth), above["conv"][parent], n[inside],
                           children[inside], level["leaves"][inside], level["saved"][inside], digests,
                           above["open"][parent], place])
        below = level
    return closed, first[::-1], last[::-1], int(lengths[-1])


_NODE_NAMES = [f.split()[0] for f in NODE.split(", ")]
_SHARD_SCHEMA = f"shard int, {NODE}, parent_open boolean, place long, first {OPEN}, last {OPEN}"


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = [b for b in batches if b.num_rows]
    if not table:
        return
    table = pa.Table.from_batches(table)
    turns = table["turns"].combine_chunks()
    a, b, size = (np.asarray(c).astype(np.int64) for c in turns.flatten().flatten())
    lengths = np.asarray(turns.value_lengths()).astype(np.int64)
    closed, first, last, last_depth = _shard(table["conv_id"].to_numpy().astype(np.int64), lengths, a, b, size)
    shard = TaskContext.get().partitionId()
    open_type = pa.list_(pa.struct([(n, pa.int32() if n == "bytes" else pa.binary() if n == "ends" else pa.int64())
                                    for n in ("a", "b", "bytes", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends")]))

    def batch(columns, n, paths):
        kinds = [pa.int64()] * 7 + [pa.string(), pa.bool_(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array([shard] * n, pa.int32()), *(pa.array(c, k) for c, k in zip(columns, kinds)),
             *(pa.array(p, open_type) for p in paths)], names=["shard", *_NODE_NAMES, "parent_open", "place", "first", "last"])

    yield batch([[None], [last_depth], *[[None]] * 8], 1, [[first], [last]])
    for columns in closed:
        n = len(columns[0])
        yield batch(columns, n, [[None] * n] * 2)


class _Merged:
    """An open node whose parts are being put together."""

    def __init__(self, part: dict, depth: int):
        self.key, self.bytes, self.depth = (part["a"], part["b"]), part["bytes"], depth
        self.conv, self.n, self.children, self.leaves, self.saved = part["conv_id"], 0, 0, 0, 0
        self.ends, self.any_end = hashlib.sha256(), False
        self.places: list[dict] = []        # where finished children in each shard look for this node
        self.waiting: list[dict] = []       # finished children, which still need its conv_id

    def add(self, part: dict, shard: int, place: int) -> None:
        self.conv = min(self.conv, part["conv_id"])
        self.n += part["n_convs"]
        self.children += part["n_children"]
        self.leaves += part["n_leaves"]
        self.saved += part["saved_tokens"]
        if part["ends"]:
            # Shards follow each other in conv_id where sequences are equal.
            self.ends.update(b"," * self.any_end + part["ends"])
            self.any_end = True
        self.places.append({"shard": shard, "place": place})

    def finish(self, parent: _Merged | None) -> Iterator[dict]:
        leaves = self.leaves if self.children else 1
        saved = self.saved + (self.n - 1) * self.bytes
        for child in self.waiting:
            yield child | {"parent_conv_id": self.conv}
        row = {"conv_id": self.conv, "depth": self.depth, "parent_conv_id": None, "n_convs": self.n, "n_children": self.children,
               "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": self.ends.hexdigest(), "places": self.places}
        if parent is None:
            yield row
        else:
            parent.waiting.append(row)
            parent.children += 1
            parent.leaves += leaves
            parent.saved += saved


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks the shards' first and last paths in order, with the path reached so far as a stack."""
    kind = pa.schema([(n, pa.string() if n == "ends_sha256" else pa.int64()) for n in _NODE_NAMES]
                     + [("places", pa.list_(pa.struct([("shard", pa.int32()), ("place", pa.int64())])))])
    path: list[_Merged] = []

    def close(depth):
        while len(path) > depth:
            node = path.pop()
            yield from node.finish(path[-1] if path else None)

    def rows():
        for shard in (row for batch in batches for row in batch.to_pylist()):
            first, last = shard["first"], shard["last"]
            known = 0
            while known < min(len(path), len(first)) and path[known].key == (first[known]["a"], first[known]["b"]):
                known += 1
            yield from close(known)
            for depth, part in enumerate(first):
                if depth == len(path):
                    path.append(_Merged(part, depth))
                path[depth].add(part, shard["shard"], depth)
            if last:
                # The last path leaves the first one where its own nodes begin.
                begins = shard["depth"] - len(last) + 1
                yield from close(begins)
                for depth, part in enumerate(last, begins):
                    path.append(_Merged(part, depth))
                    path[depth].add(part, shard["shard"], -depth - 1)
        yield from close(0)

    block: list[dict] = []
    for row in rows():
        block.append(row)
        if len(block) == 10_000:
            yield pa.RecordBatch.from_pylist(block, kind)
            block = []
    if block:
        yield pa.RecordBatch.from_pylist(block, kind)


def prefix_tree(sequences: DataFrame) -> DataFrame:
    """The nodes of the tree over conversations given as rows of ``turn_sequences``, one per conv_id.

    Returns for each distinct opening: conv_id (the least member), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes
    without children below it or itself), saved_tokens (bytes that storing each
    shared turn once saves below it) and ends_sha256 (hash of the comma-joined
    ids of the conversations that end here).  A conversation without turns
    belongs to the root alone; without conversations there is no root."""
    placed = sequences.select("conv_id", F.col("turns").cast(TURNS).alias("turns")).repartitionByRange("turns", "conv_id")
    nodes = staged(placed.mapInArrow(_shard_nodes, _SHARD_SCHEMA), "conversation_shards")
    paths = nodes.filter(F.col("first").isNotNull()).select("shard", "depth", "first", "last")
    merged = staged(paths.repartition(1).sortWithinPartitions("shard").mapInArrow(
        _merge, f"{NODE}, places array<struct<shard: int, place: bigint>>"), "conversation_open_nodes")
    closed = nodes.filter(F.col("first").isNull())
    # Each shard has its own copy of the ids of its open nodes, so no node gathers all its children in one task.
    known = merged.select(F.explode("places").alias("p"), F.col("conv_id").alias("found")).select("p.*", "found")
    under_open = closed.filter("parent_open").join(known, ["shard", "place"]).withColumn("parent_conv_id", F.col("found"))
    return (closed.filter("NOT parent_open").select(*_NODE_NAMES)
            .unionByName(under_open.select(*_NODE_NAMES)).unionByName(merged.select(*_NODE_NAMES)))
