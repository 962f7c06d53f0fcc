"""From raw documents to token ids: five stages, each written before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm import bpe, exact, language, mixing, near
from queuecast.llm.membership import among, without
from queuecast.llm.stages import Scratch, read_documents
from queuecast.sources import tables


#: Column that the stages add to tell rows apart, as doc_id may repeat or be missing.
ROW = "_pipeline_row"
#: A predicted language at least this probable replaces the given one.
SURE = 0.99
#: A text that takes more bits a byte than it has is in no language learned; clean documents that the model had not seen took 6 at most.
MOST_BITS = 8


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no known language, and corrects or fills in the language of the others.

    Each half of the texts is judged by what the other half teaches, so no text
    vouches for itself; if one half names no language, both are judged by the
    other.  If no document does, nothing can be learned and all stay as they are.
    Every row gets an id of its own (``ROW``), which later stages tell rows apart by.
    """
    rows = docs.select("doc_id", "text", "lang", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"), F.struct("*").alias("row"))
    named = {r["half"] for r in rows.where("lang is not null and text is not null").select("half").distinct().collect()}
    own_id = F.monotonically_increasing_id().alias(ROW)
    if not named:
        return docs.select("*", own_id)
    found = [language.predict(rows.where(F.col("half") == k), language.train(rows.where(F.col("half") != k) if 1 - k in named else rows)) for k in (0, 1)]
    known = found[0].unionByName(found[1]).where(
        (F.col("lang_pred") != language.UNDETERMINED) & (F.col("code_bits") <= MOST_BITS * F.octet_length("text")))
    sure = F.when(F.col("score") >= SURE, F.col("lang_pred"))
    return known.select(F.col("row").withField("lang", F.coalesce(sure, "lang", "lang_pred")).alias("row")).select("row.*", own_id)


def keep_one(docs: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """Drops the rows of each group (``ROW``, ``group``) but the one whose ``ROW`` is ``best``."""
    named = among(docs.select(ROW, "doc_id"), groups.select(ROW), ROW).join(groups, ROW)
    kept = named.groupBy("group").agg(best.alias(ROW)).select(ROW)
    return without(docs, groups.select(ROW).join(kept, ROW, "left_anti"), ROW)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of equal texts, the one with the largest doc_id."""
    groups = Scratch(spark, "exact-groups").store(exact.copies(docs, ROW).select(F.col("id").alias(ROW), F.col("keep_id").alias("group")))
    return keep_one(docs, groups, F.max(F.struct("doc_id", ROW))[ROW])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates, the one with the smallest doc_id."""
    links = Scratch(spark, "near-groups").store(near.near_groups(docs, ROW).where("id != component_id"))
    groups = links.select(F.col("id").alias(ROW), F.col("component_id").alias("group")).unionByName(
        links.select(F.col("component_id").alias(ROW), F.col("component_id").alias("group")).distinct())
    return keep_one(docs, groups, F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW])


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops or repeats documents so that domains come to their target shares."""
    labels = mixing.labelled_domains(tables.read_table(spark, sf_dir, "labels"))
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    uses = mixing.copies(F.col("rate"), F.col("row.doc_id"))
    return mixing.mix(rows, labels, mixing.TARGETS, carry=["row"]).select(
        "row", F.explode(F.array_repeat(F.lit(0), uses))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian 32-bit integers."""
    ranks = bpe.broadcast_ranks(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text")


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", mix_domains),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder and returns the last one's rows."""
    docs, scratch = read_documents(spark, sf_dir), Scratch(spark, "pipeline")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
