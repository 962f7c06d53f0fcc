"""The conversation trie against a direct computation, on small conversations made up for the tests."""

import hashlib
import random
import re

import pytest

from queuecast.llm import trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations):
    """All nodes, from sets of members of every opening."""
    members = {}
    for i, said in conversations.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(i)
    out = set()
    for opening, ids in members.items():
        under = [x for x in members if x[: len(opening)] == opening]
        children = [x for x in under if len(x) == len(opening) + 1]
        leaves = [x for x in under if not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in members)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in under if x)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(opening))
        out.add((min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids), len(children), len(leaves), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("per_task", [1, 7, 1000])
def test_random_conversations(spark, per_task):
    draw = random.Random(per_task)
    said = {i: [(draw.choice(["user", "assistant"]), draw.choice(["", "a b", "a b c  d"])) for _ in range(draw.choice([0, 1, 2, 3, 3, 4, 40]))]
            for i in [*range(60), -5, 1 << 40]}
    said |= {100 + i: [("user", "same")] * (3 + i % 2) for i in range(30)}
    rows = [(i, k, role, text or draw.choice([None, ""]), "clash") for i, turns in said.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in said], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, per_task).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected(said)


def test_nulls_and_empty_table(spark):
    rows = spark.createDataFrame([(7, 1, None, None, ""), (7, None, "user", "first", ""), (None, 0, "user", "first", ""), (8, 0, "user", "first", "")], SCHEMA)
    assert set(map(tuple, trie.prefix_trie(rows).collect())) == expected({7: [("user", "first"), ("", "")], 8: [("user", "first")]})
    assert trie.prefix_trie(rows.limit(0)).count() == 0
