"""The prefix trie of all conversations: which beginnings they share, and what that saves.

Each turn becomes an id of fixed width: a digest of role and text, then the size of the text
as a big-endian number.  Conversations are dealt to tasks by ranges of their joined ids, and
each task builds an adaptive radix tree.  Byte depths at the border of two turns are the nodes
of the trie.  Only nodes on the way to a task's first or last conversation can continue in
another task; these few are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import md5, sha256
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.radix import RadixTree
from linework.session import work_dir

DIGEST, SIZE = 16, 4
WIDTH = DIGEST + SIZE
#: Conversations listed in one row of the trie's ends.
LISTED = 1_000

NODE = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, parent_conv_id long"
#: A finished node, a part of one (with ``text_bytes`` and ``place``), or conversations that end at one.
PARTS = f"{NODE}, text_bytes long, place array<long>, ends array<long>"
_NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((c.split()[0], pa.int64()) for c in NODE.split(", ")[2:])])
_PARTS = pa.schema([*_NODE, ("text_bytes", pa.int64()), ("place", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])
ROOT = md5(b"").digest()


def _below(node: bytes, turn: bytes) -> bytes:
    return md5(node + turn).digest()


@dataclass
class _Open:
    """A trie node whose subtree is still being read."""

    node: bytes
    parent: bytes | None
    depth: int
    text_bytes: int
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0
    children: list[_Open] = field(default_factory=list)

    def count(self, conv_id: int | None, n_convs: int) -> None:
        self.n_convs += n_convs
        self.conv_id = min((i for i in (self.conv_id, conv_id) if i is not None), default=None)

    def finish(self) -> None:
        self.n_leaves = self.n_leaves or 1
        self.saved_bytes += (self.n_convs - 1) * self.text_bytes

    def add_subtree(self, child: _Open) -> None:
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_bytes += child.saved_bytes

    def row(self, parent_conv_id: int | None = None) -> tuple:
        return self.node, self.parent, self.depth, self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved_bytes, parent_conv_id


def _way(key: bytes) -> set[bytes]:
    """The trie nodes from the root to ``key``."""
    way = [ROOT]
    for at in range(0, len(key), WIDTH):
        way.append(_below(way[-1], key[at : at + WIDTH]))
    return set(way)


def _task_rows(keys: list[bytes], ids: list[int | None], task: int) -> Iterator[tuple]:
    """Rows of :data:`PARTS` for the conversations of one task."""
    tree = RadixTree()
    for key, conv_id in zip(keys, ids):
        tree.insert(key, conv_id)
    first, last = _way(min(keys)), _way(max(keys))
    stack = [_Open(ROOT, None, 0, 0)]

    def close() -> Iterator[tuple]:
        done = stack.pop()
        if stack:
            stack[-1].count(done.conv_id, done.n_convs)
        if done.node in first or done.node in last:
            yield *done.row(), done.text_bytes, [task, int(done.node not in first), done.depth], None
            return
        done.finish()
        yield from ((*child.row(done.conv_id), None, None, None) for child in done.children)
        done.children.clear()
        stack[-1].add_subtree(done)
        if stack[-1].node in first or stack[-1].node in last:
            yield *done.row(), None, None, None
        else:
            stack[-1].children.append(done)

    walk = [(tree.root, b"", 0)]
    while walk:
        branch, begun, depth = walk.pop()
        while len(stack) > depth + 1:
            yield from close()
        begun += branch.path
        whole = len(begun) // WIDTH
        for turn in (begun[at * WIDTH : (at + 1) * WIDTH] for at in range(whole)):
            above = stack[-1]
            stack.append(_Open(_below(above.node, turn), above.node, above.depth + 1, int.from_bytes(turn[DIGEST:], "big")))
        if branch.values:
            own = sorted(branch.values, key=lambda i: (i is not None, i))
            stack[-1].count(next((i for i in own if i is not None), None), len(own))
            for at in range(0, len(own), LISTED):
                yield stack[-1].node, *[None] * 10, own[at : at + LISTED]
        walk += [(child, begun[whole * WIDTH :], depth + whole) for child in reversed(list(branch.ordered()))]
    while stack:
        yield from close()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _merged(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Join the parts of nodes that several tasks hold; parts come in the order of the trie."""
    stack: list[_Open] = []

    def close() -> Iterator[tuple]:
        done = stack.pop()
        done.finish()
        yield from (child.row(done.conv_id) for child in done.children)
        done.children.clear()
        if stack:
            stack[-1].add_subtree(done)
            stack[-1].children.append(done)
        else:
            yield done.row()

    for node, parent, depth, conv_id, n_convs, n_children, n_leaves, saved_bytes, text_bytes in parts:
        if len(stack) <= depth or stack[depth].node != node:
            while len(stack) > depth:
                yield from close()
            stack.append(_Open(node, parent, depth, text_bytes))
        top = stack[depth]
        top.count(conv_id, n_convs)
        top.n_children += n_children
        top.n_leaves += n_leaves
        top.saved_bytes += saved_bytes
    while stack:
        yield from close()


def gather_turns(messages: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``turns``, an array of ``(role, text)``, from one row per turn.

    Turns are ordered by ``turn``, nulls first, then by role and text.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def conversation_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of the trie and the conversations that end at each.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``(role, text)`` of any
    length; null roles and texts are empty, and a null array has no turns.  A node is a
    sequence of turns with which at least one conversation begins.  It has its ``depth``,
    the smallest ``conv_id`` among its ``n_convs`` conversations and that of its parent, the
    number of its children and of the leaves below it, and ``saved_bytes``: what its subtree
    saves if every shared turn is stored once.  The second table lists, in rows of at most
    1,000, the ``ends`` of a ``node`` in ascending order.  An empty table has no nodes.
    Several rows with one ``conv_id`` are several conversations.
    """
    spark, path = conversations.sparkSession, work_dir(conversations.sparkSession, "trie")

    def turn_id(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
        return F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 2 * SIZE, "0"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            keys += batch.column(1).to_pylist()
        if keys:
            yield from _batches(_task_rows(keys, ids, TaskContext.get().partitionId()), _PARTS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _batches(_merged(rows), _NODE)

    key = F.unhex(F.array_join(F.transform("turns", turn_id), ""))
    keyed = stored(conversations.select(F.col("conv_id").cast("long"), F.coalesce(key, F.lit(b"")).alias("key")), "keys")
    parts = stored(keyed.repartitionByRange("key", "conv_id").mapInArrow(build, PARTS), "parts")
    # At most two ways from the root to a conversation for each task.
    shared = parts.where("place is not null").repartition(1).sortWithinPartitions("place")
    columns = _NODE.names
    merged = stored(shared.select(*columns[:8], "text_bytes").mapInArrow(merge, NODE), "shared")

    whole = parts.where("place is null and ends is null").select(columns)
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("least"))
    below = whole.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "least"))
    return below.select(columns).unionByName(merged), parts.where("ends is not null").select("node", "ends")


def end_digests(ends: DataFrame) -> DataFrame:
    """Return ``node, ends_sha256``: the SHA-256 of the ids that end at a node, joined by commas."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            last, state = None, None
            for node, ids in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
                text = ",".join(map(str, ids)).encode()
                if node == last:
                    state.update(b"," + text)
                    continue
                if state:
                    yield last, state.hexdigest()
                last, state = node, sha256(text)
            if state:
                yield last, state.hexdigest()

        yield from _batches(rows(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    ordered = ends.repartition("node").sortWithinPartitions("node", "ends")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")
