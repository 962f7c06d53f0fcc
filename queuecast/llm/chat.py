"""Conversations as training windows within a token budget.

Running sums of turn tokens place every turn in one window, so that windows
begin and end with whole turns.  A window after the first repeats the system turn
and, up to a limit, the turns before it; what it repeats is not learned again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
LINE_BREAK = "<|nl|>"
BUDGET, HISTORY = 2048, 512


def escape(text: Column) -> Column:
    """Text without ``<|``: one more backslash goes between the two, however many stand there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def turn_tokens(text: Column) -> Column:
    """Estimated tokens of a turn: a quarter of its bytes, and four for the marks around it."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Formats conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows.

    Returns ``conv_id``, ``window``, ``formatted``, ``n_repeated`` (turns at the
    front that an earlier window has, too) and ``loss``, the places in
    ``formatted`` of assistant texts to learn from: each text is in one window's
    ``loss``.  A window has at most ``budget`` tokens unless a single turn and
    the system turn have more; such a window repeats no other turn.  A null role or
    text counts as empty, turns of one number follow each other by role and text,
    repeated rows are turns of their own, and null conversation ids are one
    conversation.
    """
    turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = turn.rowsBetween(Window.unboundedPreceding, -1)
    role = F.regexp_replace(escape(F.col("role")), "\n", LINE_BREAK)
    opening = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    rows = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .withColumns({"tokens": turn_tokens(F.col("text")), "opening": F.length(opening),
                          "shown": F.concat(opening, escape(F.col("text")), F.lit(TURN_END + "\n"))})
            .withColumns({"place": F.row_number().over(turn), "start": F.coalesce(F.sum("tokens").over(before), F.lit(0))})
            .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system")))
    kept = F.first(F.when(F.col("system"), F.struct("shown", "tokens"))).over(turn.rowsBetween(Window.unboundedPreceding, 0))
    room = F.greatest(F.lit(budget - history) - F.coalesce(F.col("kept.tokens"), F.lit(0)), F.lit(1))
    part, last = F.floor(F.col("start") / F.col("room")), F.floor((F.col("start") + F.col("tokens") - 1) / F.col("room"))
    lately = Window.partitionBy("conv_id").orderBy("start").rangeBetween(-history, -1)
    rows = (rows.withColumn("kept", kept).withColumn("room", room)
            .withColumn("window", 2 * part + (last > part).cast("long"))  # a turn across a border has a window of its own
            .withColumn("lately", F.collect_list(F.when(~F.col("system"), F.struct("start", "shown", "tokens"))).over(lately)))
    windows = rows.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "shown", "role", "opening"))).alias("new"),
        F.min(F.struct("place", "start", "lately", F.col("kept.shown").alias("system"), F.col("kept.tokens").alias("system_tokens"))).alias("first"),
        F.sum("tokens").alias("tokens"))
    # Turns that began up to `spare` tokens ago also end before the window starts, so all of them fit.
    spare = F.lit(budget) - F.col("tokens") - F.coalesce("first.system_tokens", F.lit(0))
    lately = F.filter("first.lately", lambda x: x["start"] >= F.col("first.start") - spare)
    repeated = F.concat(F.when((F.col("first.place") > 1) & F.col("first.system").isNotNull(), F.array("first.system")).otherwise(
        F.array().cast("array<string>")), F.transform(F.array_sort(lately), lambda x: x["shown"]))
    learn = lambda done, x: F.array_append(done["loss"], F.struct(
        (done["at"] + x["opening"]).alias("start"), (F.length(x["shown"]) - x["opening"] - len(TURN_END) - 1).alias("length")))
    nothing = F.array().cast("array<struct<start:int,length:int>>")
    placed = F.aggregate(
        "new", F.struct(F.length(F.array_join("repeated", "")).alias("at"), nothing.alias("loss")),
        lambda done, x: F.struct((done["at"] + F.length(x["shown"])).alias("at"),
                                 F.when(x["role"] == "assistant", learn(done, x)).otherwise(done["loss"]).alias("loss")))
    return windows.withColumn("repeated", repeated).select(
        "conv_id", "window", F.concat(F.array_join("repeated", ""), F.array_join(F.transform("new", lambda x: x["shown"]), "")).alias("formatted"),
        F.size("repeated").alias("n_repeated"), placed["loss"].alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (role and text) and ``learned`` (assistant texts), read from formatted windows alone."""
    def turn(shown: Column) -> Column:
        role = F.replace(F.substring_index(shown, "\n", 1), F.lit(LINE_BREAK), F.lit("\n"))
        body = F.substring(shown, F.instr(shown, "\n") + 1, F.length(shown))
        return F.struct(unescape(role).alias("role"), unescape(F.substring_index(body, TURN_END, 1)).alias("text"))

    shown = F.split("formatted", F.lit(r"\Q" + TURN_START + r"\E"))  # nothing stands before the first turn
    new = F.slice(shown, F.col("n_repeated") + 2, F.size(shown))
    learned = F.transform("loss", lambda x: unescape(F.substring(F.col("formatted"), x["start"] + 1, x["length"])))
    parts = windows.select("conv_id", "window", F.length("formatted").alias("chars"), F.transform(new, turn).alias("turns"), learned.alias("learned"))
    return parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "learned"))).alias("parts"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.learned").alias("learned"), "formatted_chars")


def window_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and gives counts and digests of what was read."""
    back = read_windows(format_windows(turns))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
