"""Quality rules in a short-circuit cascade.

Rules are conditions that reject a text.  What each one costs and how much it
rejects is estimated on a sample; rules then run in the order of what they
reject per second, and a text that one rule rejects is not shown to the next.
The order decides the time only, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.stages import Scratch, read_documents

#: Rows that costs are measured on, about, and how often each rule runs over them.
SAMPLE_ROWS = 1_000
REPEATS = 20
#: A rule is timed so many times; the shortest time counts.
TIMINGS = 3
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Characters that separate words.
SPACE = r"\x20\x09-\x0D"
WINDOW = 3


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds word and line measures of whole texts; a null text has no words.

    ``n_repeat_words`` counts words in windows of three words that the text has
    at least twice, the first time included.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(f"[^{SPACE}]+"), F.lit(0))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    windows = F.transform("_words", lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)))
    ranked = F.array_sort(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("i"))))
    same = lambda a, b: F.coalesce(a["window"] == b["window"], F.lit(False))
    repeated = F.filter("_ranked", lambda x, k: same(x, F.get("_ranked", k - 1)) | same(x, F.get("_ranked", k + 1)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(*(x["i"] + k for k in range(WINDOW))))))
    return (docs.withColumns({"_words": words, "_lines": lines})
            .withColumn("_windows", F.slice(windows, F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))))
            .withColumn("_ranked", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ranked))
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": F.coalesce(F.array_size(covered), F.lit(0)).cast("long")})
            .drop("_words", "_lines", "_windows", "_ranked"))


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def rules(text: str = "text") -> dict[str, Column]:
    """Conditions on a measured text that reject it; each looks at what prose has little of."""
    count = lambda pattern: F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(pattern))
    return {
        "symbols": F.col("n_symbols") * 10 > F.col("n_words") * 3,
        "repeated lines": F.col("n_dup_lines") * 2 > F.col("n_lines"),
        "long words": F.col("word_chars") > F.col("n_words") * 20,
        "shouting": count(r"\b\p{Lu}{2,}\b") * 10 > F.col("n_words") * 4,
        "exclamations": count("!!") * 10 > F.col("n_words") * 3,
    }


def order_rules(docs: DataFrame, conditions: Mapping[str, Column], text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a measured sample of ``docs``, highest first.

    Each rule runs over the sample many times, and the time that a rule without
    any work takes is not counted, so that what a job costs by itself has no say.
    """
    total = docs.count()
    if not total:
        return list(conditions)
    sample = Scratch(docs.sparkSession, "rule-sample").store(measure(docs.sample(min(1.0, sample_rows / total), seed=7), text))
    repeated = sample.withColumn("_repeat", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def run(condition: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = repeated.agg(F.count_if(condition & (F.col("_repeat") > 0))).first()[0]
        return time.perf_counter() - start, rejected

    run(F.lit(True))
    idle = min(run(F.lit(True))[0] for _ in range(TIMINGS))
    worth = {}
    for name, condition in conditions.items():
        timed = [run(condition) for _ in range(TIMINGS)]
        worth[name] = timed[0][1] / max(min(timed)[0] - idle, 1e-3)
    return sorted(worth, key=worth.get, reverse=True)


def cascade(docs: DataFrame, conditions: Mapping[str, Column], order: list[str]) -> Column:
    """True if a rule rejects the row; later rules are evaluated only for rows that earlier ones let pass."""
    rejected = F.lit(False)
    for name in reversed(order):
        rejected = F.when(F.coalesce(conditions[name], F.lit(False)), True).otherwise(rejected)
    return rejected


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures, ``base_failed`` and ``kept``; a null or empty text fails.

    Rows are never dropped; columns of these names are replaced.
    """
    conditions = rules(text)
    measured = measure(docs, text)
    order = order_rules(docs, conditions, text)
    return measured.withColumn("base_failed", base_failed()).withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(~cascade(measured, conditions, order)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is good enough to train on."""
    return judge(read_documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
