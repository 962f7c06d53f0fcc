"""Exact duplicates by most-significant-digit radix partitioning.

A text is read as its byte length followed by its bytes, A-Z lower-cased.
Texts are split into groups by their first digit, each group by the next one,
and so on; a group that is down to one text is finished, and a group whose
texts have ended holds equal texts.  Only bytes are compared, never digests.
The first digit is the length with 64 bytes, which already parts nearly all
texts that differ; later digits are longer, so that even texts of many
megabytes need few passes, and only texts with a likely copy take part.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuecast.llm.membership import among
from queuecast.llm.stages import Scratch, read_documents

FIRST_DIGIT = 64
#: Each later digit is this many times as long as the one before, up to the longest.
DIGIT_GROWTH = 64
LONGEST_DIGIT = 1 << 20


@F.arrow_udf(T.BinaryType())
def lower_ascii(data: pa.Array) -> pa.Array:
    """UTF-8 bytes with A-Z lower-cased and every other character kept."""
    valid, offsets, values = data.buffers()
    return pa.Array.from_buffers(data.type, len(data), [valid, offsets, pa.py_buffer(values.to_pybytes().lower() if values else b"")],
                                 offset=data.offset)


def text_bytes(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def _split(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows that share ``group`` and ``digit`` with another one, with the new group's largest id and size.

    The new groups are written first: a join of two tables can be split where one
    group has very many rows, a join with an aggregate over the same rows can't.
    """
    groups = rows.groupBy("group", "digit").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(scratch.store(groups.where("group_size > 1")), ["group", "digit"]).drop("group", "digit")


def copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``keep_id`` and ``group_size`` of every document that has an exact copy."""
    scratch = Scratch(docs.sparkSession, "exact-copies")
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), text_bytes(text).alias("data"))
    heads = rows.select("id", F.octet_length("data").alias("size"), F.octet_length("data").alias("group"),
                        lower_ascii(F.substring("data", 1, FIRST_DIGIT)).alias("digit"))
    found = scratch.store(_split(heads, scratch))
    ended = [found.where(F.col("size") <= FIRST_DIGIT)]
    longest = found.agg(F.max("size")).first()[0] or 0
    done = width = FIRST_DIGIT
    rest = None
    while longest > done:
        if rest is None:
            still = found.where(F.col("size") > done).select("id", "size", F.col("keep_id").alias("group")).distinct()
            rest = among(rows, still.select("id"), "id").join(still, "id").withColumn("data", F.expr(f"substring(data, {done + 1})"))
            rest = scratch.store(rest.withColumn("data", lower_ascii("data")))
        width = min(width * DIGIT_GROWTH, LONGEST_DIGIT)
        split = scratch.store(_split(rest.withColumn("digit", F.substring("data", 1, width)).withColumn(
            "data", F.expr(f"substring(data, {width + 1})")), scratch))
        done += width
        ended.append(split.where(F.col("size") <= done))
        rest = split.where(F.col("size") > done).select("id", "size", F.col("keep_id").alias("group"), "data")
    out = ended[0].select("id", "keep_id", "group_size")
    for part in ended[1:]:
        out = out.unionByName(part.select("id", "keep_id", "group_size"))
    return out.distinct()


def mark_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds ``keep_id``, ``group_size`` and ``kept`` to every document.

    Texts are equal when they are identical after lower-casing A-Z only; a
    null text counts as empty.  Of equal texts the document with the largest id
    stays.  An id stands for one text: repeated rows of one document count
    towards the group and are marked alike.  A row without an id stays and is
    compared with none; its ``keep_id`` is null.  Columns of these three names
    are replaced.
    """
    found = copies(docs, doc_id, text).withColumnsRenamed({"id": "_id", "keep_id": "_keep", "group_size": "_size"})
    keep = F.coalesce("_keep", F.col(doc_id))
    return docs.join(found, docs[doc_id] == found["_id"], "left").withColumns({
        "keep_id": keep, "group_size": F.coalesce("_size", F.lit(1).cast("long")),
        "kept": F.coalesce(keep == F.col(doc_id), F.lit(True))}).drop("_id", "_keep", "_size")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    docs = read_documents(spark, tables_dir).select(
        "doc_id", "text", F.sha2(lower_ascii(text_bytes("text")), 256).alias("text_sha256"))
    return mark_exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
