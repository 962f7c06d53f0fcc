"""Mixing documents to target weights of domains that each belongs to in part.

A classifier trained on a labelled table predicts how much of each document
belongs to each domain.  Nonnegative rates, how often to use each document, are
then fitted by projected gradient descent so that the expected tokens of each
domain come to the target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.stages import Scratch, read_documents
from queuecast.sources import tables

#: Labelled documents the classifier is fitted on, about; drawn by a hash of their id.
TRAINING_DOCUMENTS = 12_000
FEATURES = 1 << 16
#: Fitting ends when no domain misses its target by more than this share of all tokens,
#: or when a plain gradient step takes less than this share off the squared misses: documents that belong to a domain only
#: in part may leave some of it whatever the rates are.
TOLERANCE = 1e-4
WORTH_A_STEP = 0.03

#: Wanted shares of the expected tokens: no abuse, and a tenth of raw text at most.
TARGETS = {"clean": 0.9, "raw": 0.1, "toxic": 0.0}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from quality labels: toxic before raw (low quality) before clean."""
    return labels.where("doc_id is not null and quality is not null").select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(
        F.col("quality") == 0, "raw").otherwise("clean").alias("domain")).distinct()


def fit_domains(docs: DataFrame, labels: DataFrame, text: str = "text") -> PipelineModel | None:
    """Learns domains from labelled documents; a document votes with the distinct words it has.

    None if no document has a label.
    """
    n = max(1, labels.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, TRAINING_DOCUMENTS / n)
    rows = labels.where(draw).join(docs.select("doc_id", F.coalesce(text, F.lit("")).alias("_text")), "doc_id")
    if rows.isEmpty():
        return None
    return Pipeline(stages=[
        Tokenizer(inputCol="_text", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True),
        StringIndexer(inputCol="domain", outputCol="_label", handleInvalid="skip"),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_posterior", family="multinomial",
                           maxIter=40, regParam=0.003, standardization=False),
    ]).fit(rows)


def posteriors(docs: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """Adds ``tokens``, the number of words, and ``posterior``, an array in the order of :func:`domains`."""
    words, features, _, classifier = model.stages
    found = classifier.transform(features.transform(words.transform(docs.withColumn("_text", F.coalesce(text, F.lit(""))))))
    return found.select(*docs.columns, F.size(F.filter("_words", lambda w: w != "")).cast("long").alias("tokens"),
                        vector_to_array("_posterior").alias("posterior"))


def domains(model: PipelineModel) -> list[str]:
    return list(model.stages[2].labels)


def _rate(steps: list[tuple[float, np.ndarray]]) -> Column:
    """Each document's rate after the given steps from rate 1, never below 0.

    A step is how much of the last change goes on, and what to take off for each domain.
    """

    @F.arrow_udf("double")
    def rate(posterior: pa.Array) -> pa.Array:
        share = posterior.flatten().to_numpy().reshape(len(posterior), -1)
        rates = before = np.ones(len(share))
        for momentum, step in steps:
            rates, before = np.maximum(0, rates + momentum * (rates - before) - share @ step), rates
        return pa.array(rates)

    return rate(F.col("posterior"))


def fit_rates(members: DataFrame, weights: np.ndarray) -> DataFrame:
    """Adds ``rate``: expected tokens per domain, ``sum(tokens * rate * posterior)``, follow ``weights``.

    ``miss`` is what the fit leaves: the largest difference between a domain's
    expected tokens and its target, as a share of all tokens that there are.

    The total is as large as it must be for no wanted domain to shrink.  Squared
    misses are weighted by the inverse of the domains' second moments, with
    which a step of 1 is safe; steps gather momentum for as long as that helps.
    A document's rate follows from its posterior and the steps so far, so a round
    sends the driver one sum for each domain and writes nothing.  Without any
    token all rates are 1.
    """
    size = len(weights)
    sums = lambda weight: [F.sum(weight * F.col("posterior")[i]) for i in range(size)]
    moments = members.agg(*(x for i in range(size) for x in sums(F.col("tokens") * F.col("posterior")[i]))).first()
    best: list[tuple[float, np.ndarray]] = []
    left = 0.0
    if moments and moments[0] is not None and sum(moments) > 0:
        second = np.array(moments, float).reshape(size, size)
        have = second.sum(1)
        wanted = weights > 0
        goal = weights / weights.sum() * (have[wanted] / weights[wanted]).max() * weights.sum()
        inverse = np.linalg.pinv(second, rcond=1e-9)
        squared = lambda tokens: (tokens - goal) @ inverse @ (tokens - goal)
        largest = lambda tokens: float(np.abs(tokens - goal).max() / have.sum())
        steps, now, before, least, left, fast = [], have, have, squared(have), largest(have), 0
        while left > TOLERANCE:
            momentum = fast / (fast + 3)
            steps.append((momentum, inverse @ (now + momentum * (now - before) - goal)))
            found = members.withColumn("rate", _rate(steps)).agg(*sums(F.col("tokens") * F.col("rate"))).first()
            now, before = np.array(found, float), now
            worth = squared(now) <= (1 - WORTH_A_STEP) * least
            if squared(now) < least:
                best, least, left = steps.copy(), squared(now), largest(now)
            if not worth and not fast:
                break
            fast = fast + 1 if worth else 0
    return members.withColumn("rate", _rate(best)).withColumn("miss", F.lit(left))


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], text: str = "text",
        carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns to ``carry``, ``tokens``, ``domains`` (map of posteriors), ``rate`` and ``miss`` for every row of ``docs``.

    ``labels`` holds a ``domain`` for some ``doc_id``.  A domain without a target
    is wanted as little as one with target 0.  A null text has no tokens, and
    repeated rows and rows without an id are rated like any other.  If no
    document has a label, there are no domains, all rates are 1 and ``miss`` is null.
    """
    rows = docs.select(F.col(text).alias("text"), F.struct(*carry).alias("carried"))
    model = fit_domains(docs, labels, text)
    if model is None:
        words = F.filter(F.split(F.coalesce("text", F.lit("")), r"\s"), lambda w: w != "")
        return rows.select("carried.*", F.size(words).cast("long").alias("tokens"),
                           F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"),
                           F.lit(None).cast("double").alias("miss"))
    names = domains(model)
    members = Scratch(docs.sparkSession, "mixing").store(posteriors(rows, model).drop("text"))
    rated = fit_rates(members, np.array([targets.get(x, 0.0) for x in names]))
    return rated.select("carried.*", "tokens", F.map_from_arrays(F.array(*map(F.lit, names)), "posterior").alias("domains"), "rate", "miss")


def copies(rate: Column, doc_id: Column) -> Column:
    """Whole number of uses: a rate of a half or more keeps a document, what exceeds 1 is drawn by a hash of the id."""
    drawn = F.pmod(F.xxhash64(doc_id), F.lit(1 << 20)) / float(1 << 20)
    return F.when(rate < 0.5, 0).otherwise(F.floor(F.greatest(rate, F.lit(1.0)) + drawn)).cast("int")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that clean, raw and toxic text come to their target shares."""
    labels = labelled_domains(tables.read_table(spark, tables_dir, "labels"))
    return mix(read_documents(spark, tables_dir), labels, TARGETS)
