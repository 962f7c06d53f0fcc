"""Intermediate tables of one run, in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.sources import tables


class Scratch:
    """Tables that a job writes for itself, under a folder of its own.

    A written table cuts the lineage and survives lost executors.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.count = spark, 0
        self.folder = tables.stage_path(spark, f"{job}-{tables.run_id()}")

    def store(self, df: DataFrame) -> DataFrame:
        self.count += 1
        return tables.materialize(self.spark, df, f"{self.folder}/{self.count}")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "documents")
