"""Language identification by prediction with partial matching.

For each language, a tree of byte contexts is learned from labelled texts:
how often each byte followed the two bytes before it, the one before it, and
none.  A text's code length is what an arithmetic coder with that tree would
need: the longest known context codes the next byte, or an escape to the next
shorter context, which then leaves out the bytes that the longer one had.  The
statistics stay frozen while texts are scored, so code lengths are exact and
comparable, and the shortest one names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.bytetext import release_unused
from queuecast.llm.stages import read_documents

#: Labelled documents a language is learned from, about; drawn by a hash of their id.
SAMPLE_PER_LANGUAGE = 2_000
UNDETERMINED = "und"
#: Stands before every text, so that its first bytes have a context too.
START = b"\n\n"
RUN_BYTES = 1 << 17


@dataclass
class LanguageModel:
    """Bits per language of each (context, byte); bytes never seen share the last class.

    Pairs of bytes that no text had share the contexts of their second byte.
    """

    languages: list[str]
    classes: np.ndarray  # byte -> class
    size: int  # number of classes
    bits: np.ndarray  # (context, class of byte; flattened) x language
    contexts: np.ndarray | None = None  # (class of byte - 2, of byte - 1; flattened) -> context; None: each pair is one


def code_bits(counts: np.ndarray, previous: np.ndarray, unseen_bytes: int) -> np.ndarray:
    """Code length of a byte class in each context of two bytes, from how often it followed there.

    ``counts`` has a row for each context, and ``previous`` the class of its
    second byte.  The last class stands for ``unseen_bytes`` byte values without
    any count.  In every context the probabilities of all 256 bytes sum to 1.
    """
    def level(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        whole = np.maximum(total + kinds, 1)
        return np.where(seen > 0, seen / whole, np.where(total > 0, kinds / whole, 1.0) * shorter)

    second = np.zeros((counts.shape[1],) * 2)
    np.add.at(second, previous, counts)
    last = second.sum(0)
    uniform = 1 / max(1, np.count_nonzero(last == 0) - 1 + unseen_bytes)
    after_none = level(np.where(second > 0, 0, last), uniform)
    after_one = level(np.where(counts > 0, 0, second[previous]), after_none[previous])
    return -np.log2(level(counts, after_one))


def _runs(texts: pa.Array) -> Iterator[tuple[list[int], list[bytes]]]:
    """Whole texts as segments of limited length, in runs of about ``RUN_BYTES``, with the index of each one's text.

    A segment begins with the two bytes before it.  A null text counts as empty.
    """
    owners, segments, size = [], [], 0
    for i, text in enumerate(texts.cast(pa.large_binary())):
        data = START + (text.as_py() or b"").lower()
        for at in range(0, max(1, len(data) - len(START)), RUN_BYTES):
            owners.append(i)
            segments.append(data[at: at + RUN_BYTES + len(START)])
            size += len(segments[-1])
            if size >= RUN_BYTES:
                yield owners, segments
                owners, segments, size = [], [], 0
    if segments:
        yield owners, segments


def _windows(segments: list[bytes], classes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of each byte with its two predecessors, where each segment starts, and which windows lie across two segments."""
    data = classes[np.frombuffer(b"".join([*segments, START]), np.uint8)].astype(np.int32)
    ends = np.cumsum([len(x) for x in segments])
    return ((data[:-2] * size + data[1:-1]) * size + data[2:], np.concatenate([[0], ends[:-1]]),
            np.concatenate([ends - 2, ends - 1]))


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns a model from texts with a language; rows that lack either are left out.

    Each language is learned from about ``per_language`` documents, or all if
    it has fewer.  Counting runs on the executors; the driver gets the counts of
    distinct three-byte strings.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(256, np.int64), 1, np.zeros((1, 0)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(F.coalesce(draw, F.lit(0.0)) < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    every_byte = np.arange(256)

    def count(batches):
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for owners, segments in _runs(batch.column("text")):
                for name in {names[i] for i in owners}:
                    index, _, across = _windows([x for i, x in zip(owners, segments, strict=True) if names[i] == name], every_byte, 256)
                    keys, n = np.unique(np.delete(index, across), return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(keys), pa.string()), "key": keys.astype(np.int64), "n": n})
            release_unused()

    found = sample.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    key = found["key"].to_numpy()
    trail = np.stack([key >> 16, key >> 8 & 255, key & 255])
    seen = np.unique(trail)
    classes = np.full(256, len(seen))
    classes[seen] = np.arange(len(seen))
    size, bits = len(seen) + 1, []
    before, previous, byte = classes[trail]
    pairs = np.unique(before * size + previous)
    contexts = len(pairs) + np.tile(np.arange(size), size)
    contexts[pairs] = np.arange(len(pairs))
    place = contexts[before * size + previous], byte
    for name in languages:
        own = (found["lang"] == name).to_numpy()
        counts = np.zeros((len(pairs) + size, size))
        counts[place[0][own], place[1][own]] = found["n"].to_numpy()[own]
        bits.append(code_bits(counts, np.append(pairs % size, np.arange(size)), 256 - len(seen)).ravel().astype(np.float32))
    return LanguageModel(languages, classes, size, np.stack(bits, axis=1), contexts)


def code_lengths(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Bits that each whole text takes in each language."""
    bits = np.zeros((len(texts), len(model.languages)))
    for owners, segments in _runs(texts):
        index, starts, across = _windows(segments, model.classes, model.size)
        if model.contexts is not None:
            pair, byte = np.divmod(index, model.size)
            index = model.contexts[pair] * model.size + byte
        costs = model.bits[index]
        costs[across] = 0
        np.add.at(bits, owners, np.add.reduceat(costs, starts, axis=0, dtype=np.float64))
    return bits


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score``, the language's posterior probability at equal priors, and ``code_bits``, its code length.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if the model has learned no language.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, bits: double>")
    def best(texts: pa.Array) -> pa.Array:
        model = shared.value
        if not model.languages:
            return pa.array([{"lang": UNDETERMINED, "score": 0.0}] * len(texts),
                            pa.struct({"lang": pa.string(), "score": pa.float64(), "bits": pa.float64()}))
        bits = code_lengths(texts, model)
        release_unused()
        less = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
        return pa.StructArray.from_arrays(
            [pa.array(np.array(model.languages, object)[bits.argmin(1)], pa.string()), pa.array(1 / less.sum(1)), pa.array(bits.min(1))],
            ["lang", "score", "bits"])

    has_letter: Column = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    once = best.asNondeterministic()  # else a filter on the answers reads all texts a second time
    return docs.withColumn("_best", once(F.col(text))).withColumns({
        "lang_pred": F.when(has_letter, F.col("_best.lang")).otherwise(UNDETERMINED),
        "score": F.when(has_letter, F.col("_best.score")).otherwise(0.0),
        "code_bits": F.when(has_letter, F.col("_best.bits"))}).drop("_best")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, never learned from: those whose id has CRC-32 remainder 2 by 4."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts each document's language and marks those that the model has not seen."""
    docs = read_documents(spark, tables_dir)
    model = train(docs.where(~held_out()))
    return predict(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
