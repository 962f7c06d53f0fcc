"""Language-model scores of documents by stupid backoff over n-gram count tables.

Documents are dealt into blocks.  Each block's distinct n-grams are partitioned by
hash and joined there to the count table of all blocks; the counts that come back
score the block's documents.  So a very frequent n-gram is one entry for each
block, not one for each place where it stands.

A document is not its own evidence: its own n-grams are taken off the counts.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.bytetext import mix, words
from queuecast.llm.stages import read_documents

ORDER = 3
BACKOFF = 0.4
#: Text bytes of a block, about; a block is counted and scored in one task.
BLOCK_BYTES = 8 << 20
#: N-grams travel to their counts in sorted lists, one for each range of hashes; ranges grow in number with the blocks.
LEAST_BUCKETS = 256
#: Among ten billion n-grams, one in seven million has another one's hash.
HASH_BITS = 56
#: Low bytes of a hash, which are sent as they are; the sorted rest takes less than a byte.
LOW_BYTES = 4
HIGH_BITS = HASH_BITS - 8 * LOW_BYTES


def _grams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Text of every word, and for each n from 0 to ``order`` the n-grams that end at a word, with that word's index.

    The 0-gram, the same at every word, counts all words.
    """
    runs = [(x.hashes, x.text + x.first) for x in words(texts)]
    hashes, text = (np.concatenate(x) if runs else np.zeros(0, np.int64) for x in zip(*runs, strict=True)) if runs else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64))
    at, gram = np.arange(len(hashes)), np.zeros(len(hashes), np.uint64)
    out = [(gram, at)]
    for n in range(1, order + 1):
        whole = at[text[at - n + 1] == text[at]] if n > 1 else at
        whole = whole[whole >= n - 1]
        gram = np.full(len(whole), n, np.uint64)
        for k in range(n - 1, -1, -1):
            gram = mix(gram * np.uint64(0x9E3779B97F4A7C15) + hashes[whole - k])
        out.append((gram >> np.uint64(64 - HASH_BITS), whole))
    return text, out


def _pack_grams(gram: np.ndarray, first: int) -> tuple[bytes, bytes]:
    """Low bytes of sorted hashes, and a bit string for their high parts from ``first`` on: a 0 for each step up, a 1 for each hash."""
    at = (gram >> np.uint64(8 * LOW_BYTES)).astype(np.int64) - first + np.arange(len(gram))
    steps = np.zeros(at[-1] + 1, bool)
    steps[at] = True
    return gram.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :LOW_BYTES].tobytes(), np.packbits(steps).tobytes()


def _unpack_grams(low: bytes, high: bytes, first: int) -> np.ndarray:
    at = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))
    out = np.zeros((len(at), 8), np.uint8)
    out[:, :LOW_BYTES] = np.frombuffer(low, np.uint8).reshape(-1, LOW_BYTES)
    return out.view("<u8").ravel() | (at - np.arange(len(at)) + first).astype(np.uint64) << np.uint64(8 * LOW_BYTES)


def _pack_counts(n: np.ndarray) -> bytes:
    """Most counts are small and take a byte before compression; 255 stands for one of the large ones, which come first."""
    large = n[n >= 255].astype("<i8")
    return zlib.compress(len(large).to_bytes(8, "little") + large.tobytes() + np.minimum(n, 255).astype(np.uint8).tobytes(), 1)


def _unpack_counts(packed: bytes) -> np.ndarray:
    data = zlib.decompress(packed)
    size = int.from_bytes(data[:8], "little")
    n = np.frombuffer(data, np.uint8, offset=8 + 8 * size).astype(np.int64)
    n[n == 255] = np.frombuffer(data, "<i8", size, 8)
    return n


def _first_high(bucket: int, buckets: int) -> int:
    """The smallest high part of a hash in a bucket."""
    return -(-(bucket << HIGH_BITS) // buckets)


def _block_counts(table: pa.Table, order: int, buckets: int) -> pa.Table:
    """Distinct n-grams of a block with their counts, one row for each range of hashes that has any."""
    distinct, n = map(np.concatenate, zip(*(np.unique(gram, return_counts=True) for gram, _ in _grams(
        table.column("text").combine_chunks(), order)[1]), strict=True))
    sort = np.argsort(distinct, kind="stable")
    gram, n = distinct[sort], n[sort]
    held, starts = np.unique((gram >> np.uint64(8 * LOW_BYTES)).astype(np.int64) * buckets >> HIGH_BITS, return_index=True)
    parts = [*zip(held.tolist(), starts.tolist(), [*starts[1:].tolist(), len(gram)], strict=True)]
    low, high = zip(*(_pack_grams(gram[a:b], _first_high(k, buckets)) for k, a, b in parts), strict=True) if parts else ((), ())
    return pa.table({"bucket": held.astype(np.int32), "block": np.full(len(held), table.column("block")[0].as_py(), np.int32),
                     "low": pa.array(low, pa.binary()), "high": pa.array(high, pa.binary()),
                     "n": pa.array([_pack_counts(n[a:b]) for _, a, b in parts], pa.binary())})


def _count_elsewhere(table: pa.Table, buckets: int) -> pa.Table:
    """The count table of one range of hashes, joined to every block's n-grams: how often all other blocks have each."""
    first = _first_high(table.column("bucket")[0].as_py(), buckets)
    gram = [_unpack_grams(low.as_py(), high.as_py(), first) for low, high in zip(table.column("low"), table.column("high"), strict=True)]
    own = np.concatenate([_unpack_counts(x.as_py()) for x in table.column("n")])
    which = np.unique(np.concatenate(gram), return_inverse=True)[1]
    others = np.bincount(which, own).astype(np.int64)[which] - own
    parts = np.split(others, np.cumsum([*map(len, gram)])[:-1])
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "others": pa.array([*map(_pack_counts, parts)], pa.binary())})


def _block_scores(docs: pa.Table, elsewhere: pa.Table, order: int) -> pa.Table:
    """Sum of log scores and number of words for each document of a block.

    ``elsewhere`` has a number for each n-gram that the block has sent, in the order of their hashes.
    """
    text, grams = _grams(docs.column("text").combine_chunks(), order)
    distinct = [np.unique(gram, return_inverse=True, return_counts=True) for gram, _ in grams]
    sort = np.argsort(np.concatenate([x[0] for x in distinct]), kind="stable")
    others = np.zeros(len(sort), np.int64)
    if len(sort):
        others[sort] = np.concatenate([_unpack_counts(x.as_py()) for x in elsewhere.sort_by("bucket").column("others")])
    counts = np.zeros((order + 1, len(text)))  # of the n-gram that ends at each word, without the word's own document
    for n, ((_, at), (_, which, here)) in enumerate(zip(grams, distinct, strict=True)):
        total, others = here + others[: len(here)], others[len(here):]
        _, own, n_own = np.unique(mix(which.astype(np.uint64)) + text[at].astype(np.uint64), return_inverse=True, return_counts=True)
        counts[n, at] = total[which] - n_own[own]
    score = np.log(np.maximum(counts[1], BACKOFF) / np.maximum(counts[0], 1))
    for n in range(2, order + 1):
        context = np.concatenate([[0], counts[n - 1][:-1]])
        seen, penalty = counts[n] > 0, np.zeros(len(text))
        penalty[grams[n][1]] = math.log(BACKOFF)  # a text's first words have no longer context to back off from
        score = np.where(seen, np.log(np.where(seen, counts[n], 1) / np.maximum(context, 1)), score + penalty)
    size = docs.num_rows
    return pa.table({"id": docs.column("id"), "n_words": np.bincount(text, minlength=size), "log_score": np.bincount(text, score, size)})


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """``id``, ``n_words`` and ``log_score``, the sum of its words' log scores, for every row.

    A word scores the share of its context's occurrences that it follows, in all
    other documents; if it never does, the score with a context one word shorter
    times 0.4, and a word that no other document has counts as 0.4 occurrences.
    A null text, or one without words, has the sum 0.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks)).cast("int"))
    buckets = LEAST_BUCKETS + 4 * blocks
    counted = dealt.groupBy("block").applyInArrow(
        lambda t: _block_counts(t, order, buckets), "bucket int, block int, low binary, high binary, n binary")
    elsewhere = counted.groupBy("bucket").applyInArrow(lambda t: _count_elsewhere(t, buckets), "block int, bucket int, others binary")
    kind = dict(docs.dtypes)[doc_id]
    return dealt.groupBy("block").cogroup(elsewhere.groupBy("block")).applyInArrow(
        lambda a, b: _block_scores(a, b, order),
        f"id {kind}, n_words long, log_score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log score and perplexity of every document under the n-gram counts of all others."""
    return score_documents(read_documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "log_score",
        F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))).alias("perplexity"))
