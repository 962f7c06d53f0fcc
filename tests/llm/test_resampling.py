"""Importance resampling against a direct computation, on small rows made up for the test."""

import hashlib
import math
import re
import zlib
from collections import Counter

from queuecast.llm import resampling

SCHEMA = "doc_id long, text string, rank string"
WORDS = ["sun", "MOON", "star", "é", "x1", "Zürich"]
TEXTS = [
    None, "", " ,;-- ", "one", "one two", "two, one. TWO one!", "a\x00b\x7fc\nd", "same words " * 15, "same words " * 15,
    *(" ".join(WORDS[(i * k + k // 3) % 6] for k in range(15 + i)) for i in range(40)), "very long " * 70_000,
]
TARGET = ["Sun moon star sun moon.", "x1 x1 é", None, "sun"]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), Counter(zlib.crc32(" ".join(words[i: i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


def expected():
    rows = {i: features(x) for i, x in enumerate(TEXTS)}
    have, want = (sum((f for _, f in x), Counter()) for x in (rows.values(), map(features, TARGET)))
    s, t = have.total(), want.total()
    gain = {b: math.floor(1000 * math.log((want[b] + 1) * (s + 10000) / ((have[b] + 1) * (t + 10000)))) for b in have}
    out = {}
    for i, (_, f) in rows.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * n for b, n in f.items())
        out[i] = [f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long_enough = [i for i, (n, _) in rows.items() if n >= 20]
    best = sorted(long_enough, key=lambda i: (-out[i][2], i))[: 30 * len(long_enough) // 100]
    for rank, i in enumerate(best, 1):
        out[i][3] = rank
    return out


def test_weights_and_draw(spark):
    docs = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(TEXTS)], SCHEMA).repartition(5)
    target = spark.createDataFrame([(x,) for x in TARGET], "text string")
    found = resampling.resample(docs, target, percent=30).collect()
    assert {r["id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == expected()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "w " * 30, ""), (1, "w " * 30, ""), (None, "w " * 30, "")], SCHEMA)
    rows = resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and {r["n_features"] for r in rows} == {87}
    assert resampling.resample(docs.limit(0), docs).count() == 0
