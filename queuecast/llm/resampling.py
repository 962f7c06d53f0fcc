"""Drawing documents that resemble a target text collection.

Importance resampling over hashed word runs: every run of one to three words
falls into one of 10,000 buckets.  A bucket that is more common in the target
than in the documents has a positive gain, and a document weighs what the gains
of its runs add up to.  With Gumbel noise on each weight, the highest scores are a
random draw without replacement that follows the weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from operator import methodcaller

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.stages import Scratch, read_documents
from queuecast.sources import tables

ORDER = 3
BUCKETS = 10_000
#: Shorter documents are weighed, but never drawn.
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

#: Maps bytes: A-Z to lower case, and what is neither a digit, a letter nor part of a non-ASCII character to a space.
_WORD_BYTES = bytes(c if chr(c).isdecimal() or chr(c).islower() or c > 127 else c + 32 if chr(c).isupper() else 32 for c in range(128)) + bytes(range(128, 256))
#: Stands after a text in place of words that would follow; no word contains it.
_END = b"\n "


@lru_cache
def _runs(order: int) -> regex.Pattern:
    """Matches at every word, whose groups are the runs of ``order`` to 1 words that start there."""
    run = rb"([^ ]++)"
    for _ in range(order - 1):
        run = rb"(" + run + rb" [^ ]++)"
    return regex.compile(rb" (?=" + run + rb" )")


def run_hashes(text: str | None, order: int = ORDER) -> tuple[int, np.ndarray]:
    """Number of words, and the CRC-32 of every run of 1 to ``order`` words, each word separated by one space."""
    words = b" ".join((text or "").encode().translate(_WORD_BYTES).split())
    if not words:
        return 0, np.zeros(0, np.uint32)
    spans = map(methodcaller("groups"), _runs(order).finditer(b" " + words + b" " + _END * (order - 1), overlapped=True))
    hashes = np.fromiter(map(zlib.crc32, chain.from_iterable(spans)), np.uint32).reshape(-1, order)
    left = np.arange(len(hashes), 0, -1)
    return len(hashes), hashes[left[:, None] >= np.arange(order, 0, -1)]


def _packed(buckets: np.ndarray) -> bytes:
    """Ascending buckets as steps from each to the next, a byte each; 255 is added without a bucket there."""
    many, rest = np.divmod(np.diff(np.sort(buckets), prepend=0), 255)
    steps = np.full(len(rest) + many.sum(), 255, np.uint8)
    steps[np.cumsum(many + 1) - 1] = rest
    return steps.tobytes()


def _unpacked(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of a batch."""
    values = packed.to_pylist()
    steps, sizes = np.frombuffer(b"".join(values), np.uint8), np.array([*map(len, values)], np.int64)
    added = np.cumsum(np.append(0, steps), dtype=np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    here = steps != 255
    return row[here], (added[1:] - added[np.cumsum(sizes) - sizes][row])[here]


def _counted(batches: Iterable[pa.RecordBatch], order: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            n_words, runs = [], []
            for text in part.column("_text"):
                n, hashes = run_hashes(text.as_py(), order)
                n_words.append(n)
                runs.append(_packed((hashes % np.uint32(buckets)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("_id"), pa.array(n_words, pa.int64()), pa.array(runs, pa.binary())], ["id", "n_words", "runs"])


def count_runs(rows: DataFrame, key: str, text: str = "text", order: int = ORDER, buckets: int = BUCKETS) -> DataFrame:
    """``id``, ``n_words`` and ``runs`` of every row, the buckets of its runs in about a byte each."""
    kind = dict(rows.dtypes)[key]
    return rows.select(F.col(key).alias("_id"), F.col(text).alias("_text")).mapInArrow(
        lambda batches: _counted(batches, order, buckets), f"id {kind}, n_words long, runs binary")


def bucket_totals(counted: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Runs in each bucket over all rows; a task sends one row for each bucket, so the driver gets ``buckets`` numbers."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column("runs"))[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pa.array(total)], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in counted.select("runs").mapInArrow(add, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(have: np.ndarray, want: np.ndarray) -> np.ndarray:
    """1000 times the log of how much more common each bucket is in the target, rounded down; every bucket counts once more than seen."""
    size = len(have)
    return np.floor(1000 * np.log((want + 1.0) * (have.sum() + size) / ((have + 1.0) * (want.sum() + size)))).astype(np.int64)


def weigh(counted: DataFrame, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` (runs) and ``weight`` (sum of their gains) of every row."""
    @F.arrow_udf("struct<n_features long, weight long>")
    def weight(runs: pa.Array) -> pa.Array:
        row, bucket = _unpacked(runs)
        sums = np.zeros(len(runs), np.int64)
        np.add.at(sums, row, gains[bucket])
        return pa.StructArray.from_arrays([pa.array(np.bincount(row, minlength=len(runs))), pa.array(sums)], ["n_features", "weight"])

    return counted.withColumn("_sums", weight("runs")).select("id", "n_words", "_sums.*")


def gumbel(key: Column, seed: int = SEED) -> Column:
    """1000 times standard Gumbel noise, rounded down, drawn by a hash of the row's key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / float(1 << 32))))


def number(rows: DataFrame, order: list[Column], scratch: Scratch) -> DataFrame:
    """Adds ``place``, 1, 2, 3... in the given order, without bringing all rows into one task.

    Rows are sorted by ranges; what earlier ranges hold, one number for each, is added to a row's place in its own.
    """
    in_range = (1 << 33) - 1  # the id's lower 33 bits count rows within a partition
    placed = scratch.store(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33)
    before, offsets = 0, []
    for at, n in sorted(placed.groupBy(part.alias("part")).count().collect()):
        offsets.append((at, before))
        before += n
    starts = rows.sparkSession.createDataFrame(offsets, "_part long, _before long")
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn(
        "place", F.col("_before") + F.col("place").bitwiseAND(F.lit(in_range)) + 1).drop("_part", "_before")


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``percent`` of the documents with at least ``least_words`` words are drawn:
    those with the highest scores, ranked from 1, equal scores by the smaller id.
    The others have no rank.  A null text has no words and weight 0, repeated
    rows are documents of their own, and rows without an id share one draw of noise.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    counted = scratch.store(count_runs(docs, doc_id, text))
    wanted = count_runs(target.withColumn("_row", F.lit(0)), "_row", target_text)
    gains = bucket_gains(bucket_totals(counted), bucket_totals(wanted))
    scored = weigh(counted, gains).withColumn("score", F.col("weight") + gumbel(F.col("id"), seed))
    long_enough = F.col("n_words") >= least_words
    placed = number(scored, [long_enough.desc(), F.col("score").desc(), F.col("id").asc()], scratch)
    drawn = placed.where(long_enough).count() * percent // 100
    return placed.withColumn("rank", F.when(long_enough & (F.col("place") <= drawn), F.col("place"))).drop("place")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draws the documents that read most like the benchmark texts."""
    drawn = resample(read_documents(spark, tables_dir), tables.read_table(spark, tables_dir, "benchmark"))
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank", "n_words")
