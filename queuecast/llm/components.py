"""Connected components of a graph given by its links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.stages import Scratch

#: So many links, 16 MB of ids, are finished in one task instead of by more rounds.
FEW_LINKS = 1_000_000


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of all links given, by spreading the smallest label and jumping to labels of labels."""
    links = [np.stack([x.column(0).to_numpy(), x.column(1).to_numpy()]) for x in batches]
    if not links:
        return
    nodes, ends = np.unique(np.concatenate(links, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label != label[label]).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], ["node", "component"])


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Ties the neighbours of each node to the smallest node among them and itself.

    ``larger_only`` moves the neighbours larger than the node; otherwise the
    node itself moves with its smaller ones.  Each keeps what was connected
    connected.  A node with very many neighbours is no burden: its smallest one
    is found by partial aggregation, and a skewed join can be split.
    """
    if larger_only:
        sides = links.select(F.col("b").alias("a"), F.col("a").alias("b")).unionByName(links)
        least = sides.groupBy("a").agg(F.min("b").alias("least"))
        return sides.where("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").select(F.explode(F.array(
        F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x")).select("x.*")


def components(links: DataFrame, scratch: Scratch, few: int = FEW_LINKS) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes but the smallest ones.

    ``links`` has two columns of ids; direction, repeats and loops don't matter.
    Rounds of moving links towards smaller nodes end with one star for each
    component, after about as many rounds as the logarithm of its diameter.  Once
    no more than ``few`` links are left, one task finishes them.
    """
    a, b = links.columns
    now = scratch.store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 30)), F.sum("b")).first()
        if state[0] <= few:
            return scratch.store(now.coalesce(1).mapInArrow(_finish, "node long, component long"))
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        moved = scratch.store(_to_smallest(now, True).where("a > b"))
        now = scratch.store(_to_smallest(moved, False).where("a > b").distinct())
