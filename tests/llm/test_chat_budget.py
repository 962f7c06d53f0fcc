"""Windows keep their token budget, on conversations made up for the test."""

import random

from pyspark.sql import functions as F

from queuecast.llm import chat

BUDGET, HISTORY = 200, 60


def test_windows_keep_their_budget(spark):
    draw, rows = random.Random(3), []
    for i in range(80):
        if i % 2:
            rows.append((i, 0, "system", "s" * draw.choice([20, 300, 560, 900])))
        rows += [(i, k, draw.choice(["user", "assistant"]), "t" * draw.choice([0, 10, 80, 200, 500, 900])) for k in range(1, draw.randint(2, 30))]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(turns, BUDGET, HISTORY)
    shown = F.filter(F.split("formatted", F.lit(r"\Q" + chat.TURN_START + r"\E")), lambda x: x != "")
    text = lambda x: F.substring_index(F.substring(x, F.instr(x, "\n") + 1, F.length(x)), chat.TURN_END, 1)
    sizes = windows.select("n_repeated", F.transform(shown, lambda x: F.struct(chat.turn_tokens(text(x)).alias("n"), x.startswith("system").alias("system"))).alias("turns"))
    repeated = 0
    for n, turns_ in sizes.collect():
        repeated += n
        new = len(turns_) - n
        assert sum(x["n"] for x in turns_) <= BUDGET or new == 1 and all(x["system"] for x in turns_[:-1])
    assert repeated > 100 and windows.agg(F.sum(F.size("loss"))).first()[0] == turns.where("role = 'assistant'").count()
    assert chat.format_windows(turns.limit(0)).count() == 0
