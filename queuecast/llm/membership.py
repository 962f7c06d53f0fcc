"""Joining long texts with a small part of their ids, without shuffling all texts.

The wanted ids are hashed to a fixed number of bits.  That table has a bounded
size however many ids there are, so it can be broadcast, and a scan can leave out
rows whose bit is not set before anything is shuffled.  A set bit can be a
coincidence: an ordinary join follows and decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2 MB of bits, in at most 262,144 rows.
BITS = 1 << 24
WORD = 64


def _flag(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Adds ``_maybe``: false if the row's ``key`` is certainly not among ``ids``, whose only column has any name."""
    slot: Column = F.pmod(F.xxhash64(key), F.lit(BITS))
    bit = lambda at: F.call_function("shiftleft", F.lit(1).cast("long"), (at % WORD).cast("int"))
    words = ids.toDF(key).select(slot.alias("at")).groupBy(F.floor(F.col("at") / WORD).alias("_word")).agg(
        F.bit_or(bit(F.col("at"))).alias("_bits"))
    joined = rows.join(F.broadcast(words), F.floor(slot / WORD) == F.col("_word"), "left")
    return joined.withColumn("_maybe", F.coalesce(F.col("_bits").bitwiseAND(bit(slot)) != 0, F.lit(False))).drop("_word", "_bits")


def among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is among ``ids``, and a few others."""
    return _flag(rows, ids, key).where("_maybe").drop("_maybe")


def without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Exactly the rows whose ``key`` is not among ``ids``; a row without a key stays."""
    flagged = _flag(rows, ids, key)
    return flagged.where("not _maybe").unionByName(flagged.where("_maybe").join(ids.toDF(key), key, "left_anti")).drop("_maybe")
