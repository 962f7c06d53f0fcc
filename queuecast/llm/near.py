"""Near duplicates by a chosen-path set similarity join.

A document's set is its distinct word shingles.  Documents with equal sets are
one class.  Several independent trees then branch the classes: at each node a
class follows the path named by its minwise shingle, and now and then a second
one, so that similar sets keep meeting in some node while others part.  Nodes
that have become small, or don't shrink any more, are compared exhaustively, on
sketches of the sets.
What is similar by its sketch forms candidate groups, and links inside these are
confirmed on the full sets.

Only what is connected matters for the result, so a group reports links that
span it, not all its pairs, and a set already linked is not compared again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.bytetext import mix, ngrams, release_unused, words
from queuecast.llm.components import components
from queuecast.llm.membership import among
from queuecast.llm.stages import Scratch, read_documents

SHINGLE_WORDS, SIMILARITY_PERCENT = 5, 80
#: Minwise hashes of a set; trees choose among them, and their low bytes are the sketch.
MINWISE = 96
#: With 8 trees, two sets of similarity 0.8 fail to meet about once in 10,000 times even two levels down.
TREES = 8
#: Of four nodes, one lets its sets branch twice: 1.25 paths x 0.8 similarity keep one meeting alive.
SECOND_PATH_OF = 4
SMALL_NODE = 64
#: From this level on, larger nodes are compared in full too, so that branching further doesn't part what is similar.
DEEPEST = 3
#: Sketches compared in one task; larger nodes go on branching while that leaves out a tenth of their sets or more.
WIDE_NODE = 1_000
STILL_SHRINKS = 0.9
#: Sketches at least this much alike make a candidate: six standard deviations below 0.8.
SKETCH_SIMILARITY = 0.55
#: Sets compared in one task; larger groups are dealt into blocks.
BLOCK = 400
_MULTIPLIERS = mix(np.arange(1, MINWISE + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first text, number of texts, and the distinct shingles with their text, sorted."""
    for run in words(texts):
        grams, text = ngrams(run.hashes, run.text, n)
        lengths = np.bincount(run.text, minlength=run.n_texts)
        short = np.flatnonzero((lengths > 0) & (lengths < n))
        if len(short):  # fewer words than a shingle has: the whole sequence is one
            start = np.concatenate([[0], np.cumsum(lengths)])
            whole = [np.bitwise_xor.reduce(mix(run.hashes[start[i]: start[i + 1]] + np.arange(1, lengths[i] + 1, dtype=np.uint64))) for i in short]
            grams, text = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([text, short])
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        yield run.first, run.n_texts, grams[new], text[new]


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """Set size, a 128-bit fingerprint of the set, and its minwise hashes, for each document."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n_texts, grams, text in shingles(batch.column("text"), n):
                sizes = np.bincount(text, minlength=n_texts)
                have = sizes > 0
                starts = np.searchsorted(text, np.flatnonzero(have))
                prints, least = np.zeros((2, n_texts), np.uint64), np.zeros((n_texts, MINWISE), np.uint32)
                if len(starts):
                    prints[0, have] = np.add.reduceat(grams, starts)
                    prints[1, have] = np.add.reduceat(mix(grams), starts)
                    for k, factor in enumerate(_MULTIPLIERS):
                        least[have, k] = np.minimum.reduceat(grams * factor, starts) >> np.uint64(32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, n_texts), pa.array(sizes.astype(np.int64)),
                    *(pa.array(x.view(np.int64)) for x in prints),
                    *(pa.array([x.tobytes() for x in least.astype(kind)], pa.binary()) for kind in ("u4", "u1"))],
                    ["id", "n_shingles", "print_a", "print_b", "minwise", "sketch"])
            release_unused()

    return docs.mapInArrow(sign, "id long, n_shingles long, print_a long, print_b long, minwise binary, sketch binary")


def _minwise(at: Column) -> Column:
    return F.substring(F.col("minwise"), at * 4 + 1, F.lit(4))


def _branch(nodes: DataFrame) -> DataFrame:
    """The children that each class goes to; the node alone decides which minwise hashes name the paths."""
    second = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SECOND_PATH_OF)) == 0
    child = [F.xxhash64("node", _minwise(F.pmod(F.xxhash64("node", F.lit(k + 2)), F.lit(MINWISE)).cast("int"))) for k in (0, 1)]
    return nodes.select("id", F.col("size").alias("before"), F.explode(F.when(second, F.array_distinct(F.array(*child))).otherwise(F.array(child[0]))).alias("node"))


def _leaves(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """``group``, ``id``, ``pivot``: classes that share a node which branches no further, and the smallest of them."""
    nodes = classes.select("id", "minwise", F.lit(None).cast("long").alias("size"),
                           F.explode(F.sequence(F.lit(1), F.lit(TREES)).cast("array<long>")).alias("node"))
    leaves, depth = None, 0
    while True:
        depth += 1
        children = _branch(nodes)
        sizes = children.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("pivot"))
        placed = scratch.store(children.join(sizes.where("size > 1"), "node"))
        ends = F.col("size") <= SMALL_NODE
        if depth >= DEEPEST:
            ends = (F.col("size") <= WIDE_NODE) | (F.col("size") > STILL_SHRINKS * F.coalesce("before", "size"))
        ended = placed.where(ends).select(F.col("node").alias("group"), "id", "pivot")
        leaves = ended if leaves is None else leaves.unionByName(ended)
        large = placed.where(~ends)
        if large.isEmpty():
            return leaves
        nodes = large.select("id", "node", "size").join(classes.select("id", "minwise"), "id")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        keys = held.column(key).to_numpy()
        if len(keys) and (cut := int(np.argmax(keys == keys[-1]))):
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and len(held):
        yield held


def _bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _spanning(n: int, linked) -> Iterator[tuple[int, int]]:
    """Ties each member to the first one that ``linked(i, others)`` connects it with, directly or through others.

    A member once reached is not compared with again.
    """
    rest = np.arange(n)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        frontier = [first]
        while frontier and len(rest):
            hit = linked(frontier.pop(), rest)
            for j in rest[hit]:
                yield first, j
            frontier += rest[hit].tolist()
            rest = rest[~hit]


def _links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links between classes dealt to the same cell, from sketches."""
    for table in whole_groups(batches, "cell"):
        ids, bounds = table.column("id").to_numpy(), _bounds(table.column("cell").to_numpy())
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(ids), MINWISE)
        sizes, found = np.diff(bounds), []
        pairs = bounds[:-1][sizes == 2]
        pairs = pairs[(sketch[pairs] == sketch[pairs + 1]).mean(1) >= SKETCH_SIMILARITY]
        found += zip(ids[pairs], ids[pairs + 1], strict=True)
        for start, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            own = sketch[start: start + size]
            found += [(ids[start + i], ids[start + j]) for i, j in
                      _spanning(size, lambda i, rest, own=own: (own[rest] == own[i]).mean(1) >= SKETCH_SIMILARITY)]
        yield _links(found)


def _candidates(classes: DataFrame, scratch: Scratch) -> DataFrame:
    sketches = classes.select("id", "sketch")
    compare = lambda cells: cells.join(sketches, "id").repartition("cell").sortWithinPartitions("cell", "id").mapInArrow(
        _alike, "a long, b long")
    return _deal(_leaves(classes, scratch), scratch, WIDE_NODE, compare)


def _confirm(cells: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Links that hold on the full sets, between documents dealt to the same cell."""

    def confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            ids, bounds = table.column("id").to_numpy(), _bounds(table.column("cell").to_numpy())
            texts, found = table.column("text").combine_chunks(), []
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                sets = [(grams, text + first) for first, _, grams, text in shingles(texts.slice(start, end - start), n)]
                grams, owner = (np.concatenate(x) for x in zip(*sets, strict=True))
                own = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=end - start))])
                size, member = np.diff(own), np.unique(grams, return_inverse=True)[1]

                def linked(i: int, rest: np.ndarray) -> np.ndarray:
                    mark = np.zeros(len(member), bool)
                    mark[member[own[i]: own[i + 1]]] = True
                    both = np.add.reduceat(mark[member], own[:-1], dtype=np.int64)[rest]
                    return 100 * both >= percent * (size[i] + size[rest] - both)

                found += [(ids[start + i], ids[start + j]) for i, j in _spanning(end - start, linked)]
            yield _links(found)
        release_unused()

    return (cells.join(docs, "id").repartition("cell").sortWithinPartitions("cell", "id")
            .mapInArrow(confirmed, "a long, b long"))


def _deal(groups: DataFrame, scratch: Scratch, block_size: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links inside groups of any size, found by ``compare`` between rows of the same ``cell``.

    A group is dealt into blocks that each also hold its smallest member, the
    ``pivot``.  In a large group, what that leaves unconnected to the pivot is
    then compared with every block, so no link is lost and no task grows.
    """
    blocks = F.ceil(F.col("size") / block_size)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    placed = scratch.store(groups.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("id"), blocks)))
    cells = placed.select("id", F.xxhash64("group", "block").alias("cell"))
    large = placed.where(F.col("size") > block_size)
    shared = large.where("id = pivot").select(
        "id", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.xxhash64("group", k))).alias("cell"))
    links = scratch.store(compare(cells.unionByName(shared).distinct()))
    if large.isEmpty():
        return links
    reached = components(links, scratch)
    strays = large.join(reached.toDF("id", "own"), "id", "left").join(reached.toDF("pivot", "first"), "pivot", "left").where(
        F.coalesce("own", "id") != F.coalesce("first", "pivot")).select("group", "id")
    counts = strays.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("parts"))
    open_groups = scratch.store(large.join(counts, "group"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts"))
    upto = lambda top: F.explode(F.sequence(F.lit(0).cast("long"), top - 1))
    cell = F.xxhash64("group", "block", "part", F.lit(2)).alias("cell")
    rows = open_groups.withColumn("part", upto(F.col("parts"))).select("id", cell)
    queries = open_groups.join(strays, ["group", "id"]).withColumn("part", part).withColumn("block", upto(blocks)).select("id", cell)
    return links.unionByName(compare(rows.unionByName(queries).distinct()))


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document that has an id.

    Words are separated by white space, with A-Z lower-cased.  Two documents
    are linked when their sets share at least ``percent`` of their union; the
    component is the smallest id reachable over links.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = scratch.store(signatures(docs, shingle_words))
    equal = ["n_shingles", "print_a", "print_b"]
    classes = scratch.store(signed.where("n_shingles > 0").groupBy(*equal).agg(
        F.min(F.struct("id", "minwise", "sketch")).alias("x")).select(*equal, "x.*"))
    near = components(_candidates(classes, scratch), scratch)
    groups = near.select(F.col("component").alias("group"), F.col("node").alias("id")).unionByName(
        near.select(F.col("component").alias("group"), F.col("component").alias("id")).distinct())
    grouped = among(docs, groups.select("id"), "id")
    linked = components(_deal(groups.withColumn("pivot", F.col("group")), scratch, BLOCK,
                              lambda cells: _confirm(cells, grouped, shingle_words, percent)), scratch)
    first = classes.select(*equal, F.col("id").alias("first")).join(
        linked.withColumnRenamed("node", "first"), "first", "left").select(*equal, F.coalesce("component", "first").alias("component"))
    return signed.select("id", *equal).join(first, equal, "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def mark_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **how: int) -> DataFrame:
    """Adds ``n_shingles``, ``component_id`` and ``kept`` to every document.

    Of each component the document with the smallest id stays.  A null text, or
    one without words, has an empty set and is linked with nothing.  An id
    stands for one text; repeated rows of a document are marked alike.  A row
    without an id stays, with null in the other two columns.
    """
    found = near_groups(docs, doc_id, text, **how).distinct().withColumnRenamed("id", "_id")
    return docs.drop("n_shingles", "component_id", "kept").join(found, F.col(doc_id) == F.col("_id"), "left").drop("_id").withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col(doc_id), F.lit(True)))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles, with the one of each that stays."""
    return near_groups(read_documents(spark, tables_dir), shingle_words=4).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
