"""A prefix trie of conversations, to see which openings are shared and what reusing them saves.

Conversations are sorted by digests of their turns, so that those with a common
opening are neighbours.  Each range of them is one task: from the deepest common
openings to the shallowest, union-find joins neighbours, and every join is a branching
node.  Only the nodes on a range's first and last conversation can continue in
another range; those are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.stages import Scratch

#: Different conversations in a task, about.
PER_TASK = 20_000
TURN = 16  # bytes of a turn's digest
NO_ENDS = hashlib.sha256().hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (its turns' digests in a row) and ``words`` of each turn, for every conversation."""
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    said = F.array_sort(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.words").alias("words"))


def _copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First id, number and digest of all ids of each run of equal keys.

    A digest has to see all ids one after the other, but none of them is kept, so
    any number of equal conversations fits.
    """
    now, first, n, digest = None, 0, 0, hashlib.sha256()
    schema = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for key, run in groupby(zip(*(x.to_pylist() for x in batch.columns), strict=True), itemgetter(0)):
            ids = [i for _, i in run]
            if key != now:
                if n:
                    done.append((first, n, digest.hexdigest()))
                now, first, n, digest = key, ids[0], 0, hashlib.sha256()
            digest.update(("," * bool(n) + ",".join(map(str, ids))).encode())
            n += len(ids)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in done], schema)
    if n:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (first, n, digest.hexdigest()), strict=True))], schema)


@dataclass(slots=True)
class Component:
    """Neighbouring conversations ``first`` to ``last`` that are joined, and the highest node they have in common."""

    first: int
    last: int
    depth: int
    conv_id: int
    n: int
    ends: str | None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    below: list[int] = field(default_factory=list)  # rows of the node's children


def _common(a: bytes, b: bytes) -> int:
    """Turns that two conversations begin with in common."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    return next(i for i in range(0, size, TURN) if a[i: i + TURN] != b[i: i + TURN]) // TURN


def _openings(path: bytes) -> list[bytes]:
    """A key for each opening of a conversation, from none of its turns to all."""
    digest, keys = hashlib.md5(), []
    for i in range(0, len(path) + 1, TURN):
        keys.append(digest.digest())
        digest.update(path[i: i + TURN])
    return keys


class Forest:
    """The nodes of one range of different, sorted conversations.

    ``rows`` holds a list for each node: its values as in ``NODE``, then the words
    of its last text, whether it is open, its key if it is, and the key of its
    parent if that is open.  An open node may have members in other ranges, so its
    values leave out its open children and itself.
    """

    def __init__(self, paths: list[bytes], words: list[list[int]], ids: list[int], counts: list[int], ends: list[str]):
        self.paths, self.words, self.rows = paths, words, []
        self.edge_keys = {0: _openings(paths[0]), len(paths) - 1: _openings(paths[-1])}
        self.part_of = list(range(len(paths)))
        self.top = [Component(i, i, len(path) // TURN, *rest) for i, (path, *rest) in enumerate(zip(paths, ids, counts, ends, strict=True))]
        common = [_common(a, b) for a, b in zip(paths, paths[1:], strict=False)]
        for i in sorted(range(len(common)), key=common.__getitem__, reverse=True):
            self._join(self._find(i), self._find(i + 1), common[i])
        self._rise(self.top[self._find(0)], -1)

    def _find(self, i: int) -> int:
        while self.part_of[i] != i:
            self.part_of[i] = i = self.part_of[self.part_of[i]]
        return i

    def _join(self, a: int, b: int, depth: int) -> None:
        x, y = self.top[a], self.top[b]
        self._rise(x, depth)
        self._rise(y, depth)
        self.part_of[b] = a
        x.last, x.conv_id, x.n = y.last, min(x.conv_id, y.conv_id), x.n + y.n
        x.children, x.leaves, x.saved = x.children + y.children, x.leaves + y.leaves, x.saved + y.saved
        x.below += y.below

    def _rise(self, x: Component, depth: int) -> None:
        """Finishes nodes of ``x`` until the highest one is at ``depth``."""
        while x.depth > depth:
            edge = x.first if x.first == 0 else x.last
            keys = self.edge_keys.get(edge)
            words = self.words[x.first][x.depth - 1] if x.depth else 0
            if keys is None:
                x.leaves, x.saved = x.leaves or 1, x.saved + (x.n - 1) * words
            for row in x.below:
                self.rows[row][2 if keys is None else -1] = x.conv_id if keys is None else keys[x.depth]
            self.rows.append([x.conv_id, x.depth, None, x.n, x.children, x.leaves, x.saved, x.ends, words,
                              keys is not None, keys and keys[x.depth], keys[x.depth - 1] if keys and x.depth else None])
            x.below = [len(self.rows) - 1] if keys is None else []
            x.children, x.ends, x.depth = int(keys is None), None, x.depth - 1
            if keys:
                x.leaves = x.saved = 0


PARTIAL = f"{NODE}, words long, open boolean, key binary, parent binary"


def _range_nodes(table: pa.Table) -> pa.Table:
    table = table.sort_by("path")
    forest = Forest(*(table.column(x).to_pylist() for x in ("path", "words", "conv_id", "n", "ends_sha256")))
    kinds = [pa.int64()] * 7 + [pa.string(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
    names = [x.split()[0] for x in PARTIAL.split(", ")]
    columns = [pa.array(x, kind) for x, kind in zip(zip(*forest.rows, strict=True), kinds, strict=True)]
    return pa.table([*columns, pa.repeat(table.column("part")[0], len(forest.rows))], [*names, "part"])


def _merge_open(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finishes the open nodes, each given once, from the deepest to the root."""
    nodes = {x["key"]: x for batch in batches for x in batch.to_pylist()}
    for node in sorted(nodes.values(), key=itemgetter("depth"), reverse=True):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if node["depth"]:
            parent = nodes[node["parent"]]
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    names = ["key", *(x.split()[0] for x in NODE.split(", "))]
    kinds = [pa.binary(), *[pa.int64()] * 7, pa.string()]
    yield pa.RecordBatch.from_arrays([pa.array([x[name] for x in nodes.values()], kind) for name, kind in zip(names, kinds, strict=True)], names)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, per_task: int = PER_TASK) -> DataFrame:
    """One row for every different opening of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a null role or
    text counts as empty, a null turn comes first, and turns of one number keep
    an order of their own.  ``conversations`` may name further ``conv_id``, without any
    turn.  Turns without a ``conv_id`` belong to no conversation, and no conversation has no node.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in
    turns.  ``n_convs`` counts its members, ``n_leaves`` the childless nodes under it and
    itself, ``saved_tokens`` the words that need not be read again if every node's last turn is
    read once for all members, and ``ends_sha256`` digests the ids that end here.

    A conversation's digests, 20 bytes a turn, are one row.  The last step sees the nodes
    of two conversations of each range in one task, a small share of all.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    paths = scratch.store(turn_paths(turns, conversations))
    copies = paths.select(F.md5("path").alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _copies, "conv_id long, n long, ends_sha256 string")
    different = scratch.store(copies.join(paths, "conv_id"))
    ranges = different.repartitionByRange(different.count() // per_task + 1, "path").withColumn("part", F.spark_partition_id())
    nodes = scratch.store(scratch.store(ranges).groupBy("part").applyInArrow(_range_nodes, f"{PARTIAL}, part int"))
    total = lambda *names: [F.sum(x).alias(x) for x in names]
    open_nodes = nodes.where("open").groupBy("key", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"), *total("n_convs", "n_children", "n_leaves", "saved_tokens"), F.max("ends_sha256").alias("ends_sha256"))
    merged = scratch.store(open_nodes.withColumn("parent_conv_id", F.lit(None).cast("long")).coalesce(1).mapInArrow(_merge_open, f"key binary, {NODE}"))
    # A node with very many children has them in many ranges, and each range gets its own copy of the node's name.
    names = nodes.where("open").select("part", "key").join(merged.select("key", F.col("conv_id").alias("_name")), "key").withColumnRenamed("key", "parent")
    closed = nodes.where("not open")
    under_open = closed.where("parent is not null").join(names, ["part", "parent"]).withColumn("parent_conv_id", F.col("_name"))
    columns = [x.split()[0] for x in NODE.split(", ")]
    result = merged.select(columns).unionByName(closed.where("parent is null").select(columns)).unionByName(under_open.select(columns))
    return result.fillna(NO_ENDS, "ends_sha256")
