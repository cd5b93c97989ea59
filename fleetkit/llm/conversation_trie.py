"""Conversations as a trie of their turns: what many of them have in common is one path of nodes.

A conversation is known by the digests of its first 1, 2, ... turns. Each task keeps the conversations of its partition
in a z-fast trie: chains of nodes without a branch are compacted into one, which is found by the digest at its handle,
the depth in its range that the largest power of two divides. A binary search over such depths gives the node where a
conversation leaves the trie, in as many lookups as its length has bits. The trie grows batch by batch; its nodes are
then expanded, one for each depth, and Spark adds up those of different tasks. Conversations are dealt out by their turns
in order, so few nodes occur in more than one task, and copies of a conversation are counted before that.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetkit.llm.tables import staged

ROOT = b""                  # digest of no turns
NODES = 1 << 18             # compacted nodes that a task holds before it hands them on


@dataclass
class Node:
    """Depths ``top + 1`` to ``end`` of ``path``, with the sums of what ends there."""

    top: int
    end: int
    path: list[bytes]
    above: Node | None
    sums: list
    below: dict[bytes, Node] = field(default_factory=dict)


def handle(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Trie:
    """A z-fast trie of paths, each with values that ``combine`` adds to those of other paths through the same node.

    ``path[d]`` is the digest of the first ``d`` turns, so every path begins with :data:`ROOT`."""

    def __init__(self, combine: list[Callable]):
        self.combine, self.root, self.by_handle = combine, None, {}

    def __len__(self) -> int:
        return len(self.by_handle)

    def _exit(self, path: list[bytes]) -> Node:
        """The last node that ``path`` reaches, wholly or in part."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = handle(low, high)
            found = self.by_handle.get(path[middle])
            if found is None:
                high = middle - 1
            else:
                node, low = found, found.end
        whole = node.end < len(path) and node.path[node.end] == path[node.end]
        return node.below.get(path[node.end + 1], node) if whole and node.end + 1 < len(path) else node

    def add(self, path: list[bytes], values: list) -> None:
        if self.root is None:
            self.root = Node(-1, 0, path, None, [None] * len(values))
        node = self._exit(path)
        low, high = node.top + 1, min(node.end, len(path) - 1)
        while low < high:                                    # the last depth that the node and the path share
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        if low < node.end:
            node = self._split(node, low)
        if low + 1 < len(path):
            node = self._placed(Node(low, len(path) - 1, path, node, [None] * len(values)))
        self._count(node, values)

    def _placed(self, node: Node) -> Node:
        node.above.below[node.path[node.top + 1]] = node
        self.by_handle[node.path[handle(node.top, node.end)]] = node
        return node

    def _split(self, node: Node, depth: int) -> Node:
        """Cuts ``node`` behind ``depth``; returns the upper part, where nothing ends yet."""
        del self.by_handle[node.path[handle(node.top, node.end)]]
        upper = self._placed(Node(node.top, depth, node.path, node.above, [None] * len(node.sums)))
        node.top, node.above = depth, upper
        self._placed(node)
        return upper

    def _count(self, node: Node, values: list) -> None:
        node.sums = [b if a is None else a if b is None else add(a, b) for add, a, b in zip(self.combine, node.sums, values)]

    def expanded(self) -> Iterator[tuple[int, bytes, bytes | None, list]]:
        """(depth, digest, digest above, sums of all paths through it) for every depth of every node."""
        nodes = sorted(self.by_handle.values(), key=lambda n: -n.top)
        for node in [*nodes, self.root] if self.root else []:
            if node.above:
                self._count(node.above, node.sums)
            for depth in range(node.top + 1, node.end + 1):
                yield depth, node.path[depth], node.path[depth - 1] if depth else None, node.sums


def _combined(paths: DataFrame, combine: list[Callable], kinds: list[str]) -> DataFrame:
    """(depth, node, above, a, b) from rows of a path and two values: one row for each node of each task's tries."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(trie: Trie) -> Iterator[pa.RecordBatch]:
            part = []
            for depth, node, above, sums in trie.expanded():
                part.append((depth, node, above, *sums))
                if len(part) == 1 << 14:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)
                    part = []
            if part:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names=names)

        trie = Trie(combine)
        for batch in batches:
            types = [pa.int32(), pa.binary(), pa.binary(), batch.column(1).type, batch.column(2).type]
            for path, *values in zip(*(c.to_pylist() for c in batch.columns)):
                trie.add([ROOT, *path], values)
                if len(trie) >= NODES:
                    yield from rows(trie)
                    trie = Trie(combine)
        if trie.root:
            yield from rows(trie)

    names = ["depth", "node", "above", "a", "b"]
    return paths.repartitionByRange("path").mapInArrow(
        grow, f"depth int, node binary, above binary, a {kinds[0]}, b {kinds[1]}")


def _digests(paths: DataFrame, key: str, kind: str) -> DataFrame:
    """(key, path, sizes): the digests of each conversation's first 1, 2, ... turns instead of those of single turns."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chained = []
            for turns in batch.column(1).to_pylist():
                path, seen = [], ROOT
                for turn in turns:
                    seen = blake2b(seen + turn, digest_size=16).digest()
                    path.append(seen)
                chained.append(path)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chained, pa.list_(pa.binary())), batch.column(2)],
                                             names=[key, "path", "sizes"])

    return paths.mapInArrow(chain, f"`{key}` {kind}, path array<binary>, sizes array<int>")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id") -> DataFrame:
    """(key, path, sizes) for each conversation: digests of its first 1, 2, ... turns, and characters of each turn.

    Turns (columns ``turn``, ``role``, ``text``) are ordered by ``turn``, null first, and in a fixed order where it is
    equal; a null role or text counts as empty. Rows with a null key belong to no conversation. ``conversations`` may name
    further keys, which have no turns. A conversation is one row of 20 bytes a turn; its texts are not gathered.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))    # the length parts the role from the text
    rows = turns.select(key, F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("part"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(key).distinct(), allowMissingColumns=True)
    parts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return _digests(parts.select(key, "parts.digest", "parts.size"), key, turns.schema[key].dataType.simpleString())


def conversation_trie(paths: DataFrame, key: str = "conv_id") -> DataFrame:
    """The trie of :func:`conversation_paths`, one row for each distinct beginning of conversations, also the empty one.

    ``node`` and ``above`` are the digests of the beginning and of the one a turn shorter (null for the root), ``depth``
    its turns, ``first`` the smallest key of the ``n_convs`` conversations that begin so, ``above_first`` that of the one
    above, ``n_children`` the number of beginnings a turn longer. Over all beginnings that go on from it, itself included,
    ``n_leaves`` counts those that no conversation continues, and ``saved`` the characters of last turns that a copy for
    each conversation would hold in excess. Without conversations there are no nodes. ``paths`` are read several times.
    """
    kind = paths.schema[key].dataType.simpleString()
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.min(key).alias("first"))
    nodes = _combined(distinct, [operator.add, min], ["long", kind]).groupBy("depth", "node", "above").agg(
        F.sum("a").alias("n_convs"), F.min("b").alias("first"))
    nodes = staged(nodes)
    children = nodes.groupBy(F.col("above").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])

    # A node belongs to its first conversation, so a conversation owns the last part of its path. The sums of that part
    # count for all nodes above it, which the trie adds up, and within the part from the end on.
    own = nodes.groupBy("first").agg(F.sort_array(F.collect_list(F.struct("depth", "node", "n_convs", "n_children"))).alias("own"))
    owned = paths.select(F.col(key).alias("first"), "path", "sizes").join(own, "first").select(
        "first", "path", F.col("own")[0]["depth"].alias("top"), F.transform("own", lambda n: F.struct(
            n["depth"].alias("depth"), n["node"].alias("node"), (n["n_children"] == 0).cast("long").alias("leaf"),
            ((n["n_convs"] - 1) * F.coalesce(F.get("sizes", n["depth"] - 1), F.lit(0))).alias("saves"))).alias("own"))
    owned = staged(owned)

    def total(name: str) -> Column:
        return F.aggregate(f"own.{name}", F.lit(0).cast("long"), operator.add).alias(name)

    tops = owned.filter("top > 0").select(F.slice("path", F.lit(1), F.col("top") - 1).alias("path"), total("saves"), total("leaf"))
    above = _combined(tops, [operator.add, operator.add], ["long", "long"]).groupBy("node").agg(
        F.sum("a").alias("a"), F.sum("b").alias("b"))
    onwards = Window.partitionBy("first").orderBy(F.desc("depth"))
    sums = owned.select("first", F.inline("own")).select(
        "node", F.sum("saves").over(onwards).alias("saves"), F.sum("leaf").over(onwards).alias("leaf"))
    sums = sums.join(above, "node", "left").select(
        "node", (F.col("leaf") + F.coalesce("b", F.lit(0))).alias("n_leaves"),
        (F.col("saves") + F.coalesce("a", F.lit(0))).alias("saved"))
    parents = nodes.select(F.col("node").alias("above"), F.col("first").alias("above_first"))
    return nodes.join(sums, "node").join(parents, "above", "left").select(
        "node", "above", "depth", "first", "above_first", "n_convs", "n_children", "n_leaves", "saved")


def path_end(path: str = "path") -> Column:
    """The node where a conversation ends."""
    return F.coalesce(F.get(path, F.size(path) - 1), F.lit(ROOT))
