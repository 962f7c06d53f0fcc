"""Operators on documents against brute-force versions, on random rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuecast.llm import exact, near, quality, scoring


@pytest.fixture(scope="module")
def texts():
    """Short random texts with copies, changed copies, odd white space, nulls and empty ones."""
    draw = random.Random(11)
    bases = [[f"W{draw.randrange(300)}" for _ in range(draw.randrange(1, 90))] for _ in range(60)]
    made = [None, "", " \n\t", "É x", "é x"]
    for words in bases:
        made.append(" ".join(words))
        for _ in range(draw.randrange(6)):
            other = list(words)
            for _ in range(draw.randrange(4)):
                other[draw.randrange(len(other))] = f"w{draw.randrange(300)}"
            made.append(draw.choice([" ", "\n", "  "]).join(other).upper() if draw.random() < 0.5 else " ".join(other).lower())
    draw.shuffle(made)
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5).cache()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[lower(text)].append(i)
    want = {i: (max(groups[lower(x)]), len(groups[lower(x)])) for i, x in texts.items()}
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact.mark_exact_duplicates(docs).collect()} == want


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k: k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    smallest = {i: i for i in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = near.near_groups(docs, shingle_words=4).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), smallest[i]) for i in texts}


def test_quality_measures(spark):
    draw = random.Random(12)
    made = ["".join(draw.choices(["a ", "b ", "c ", "#", "<", "\n", "\t", "é "], k=draw.randrange(80))) for _ in range(300)] + [None]
    for r in quality.measure(spark.createDataFrame([*enumerate(made)], "i int, text string")).collect():
        text = made[r["i"]] or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        windows = [tuple(words[k: k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(3)}
        assert [r[x] for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)], text


def test_a_slow_rule_runs_after_a_fast_one_that_rejects_as_much(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("some words "), 60).alias("text"))
    slow = F.lit(0)
    for k in range(30):
        slow = slow + F.length(F.sha2(F.concat("text", F.lit(str(k))), 512))
    rules = {"slow": slow > 0, "never": F.col("n_words") < 0, "fast": F.col("n_words") > 0}
    assert quality.order_rules(docs, rules) == ["fast", "slow", "never"]
    assert quality.order_rules(docs.limit(0), rules) == list(rules)


def test_scores(docs, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(x)) for i, x in texts.items()}
    grams = {i: Counter(tuple(x[k - n: k]) for n in range(4) for k in range(max(n, 1), len(x) + 1)) for i, x in words.items()}
    total = sum(grams.values(), Counter())
    for r in scoring.score_documents(docs).collect():
        own, text, score = grams[r["id"]], words[r["id"]], 0.0
        count = lambda gram, own=own: total[gram] - own[gram]
        for k in range(1, len(text) + 1):
            penalty = 0
            for n in range(min(k, 3), 0, -1):
                gram = tuple(text[k - n: k])
                if count(gram) or n == 1:
                    score += penalty + np.log(max(count(gram), 0.4) / max(count(gram[:-1]), 1))
                    break
                penalty += np.log(0.4)
        assert r["log_score"] == pytest.approx(score) and r["n_words"] == len(text)
