"""License notices in texts, found by an exact set-similarity join with templates.

A template is the set of a notice's words.  A text block, any run of twice as
many words as the notice has and 24 at least, matches when it contains enough of them.  Template
words are ordered by how often the corpus has them, rarest first.  A block that
contains enough of a template must have one of its few rarest words (prefix
filter) and enough template words at all (length filter).  What is left is compared
word by word in that order, and dropped as soon as the words still to come
cannot make up for those that are missing (positional filter).  Whatever matches is found,
wherever it stands.

Notices of related licenses share most of their words.  Where blocks of several
templates overlap, the one that shares the most words with the text names the license.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.bytetext import ALPHANUMERIC, hash_spans, word_bounds, words
from queuecast.llm.stages import read_documents

#: Short phrases that name a license when their words follow each other.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

_REDISTRIBUTION = ("redistributions of source code must retain the above copyright notice this list of conditions and the following "
                   "disclaimer redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                   "following disclaimer in the documentation and or other materials provided with the distribution")
_BSD = ("redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        f"conditions are met {_REDISTRIBUTION}")
_NO_ENDORSEMENT = ("neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                   "derived from this software without specific prior written permission")
_GRANT = ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
          "files to deal in the software without restriction")

#: Words of common notices; a block needs most of them, in any order.
NOTICES = {
    "mit": _GRANT,
    "ncsa": f"{_GRANT} including without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
            f"copies subject to the following conditions {_REDISTRIBUTION} {_NO_ENDORSEMENT}",
    "bsd-2": _BSD,
    "bsd-3": f"{_BSD} {_NO_ENDORSEMENT}",
    "gpl-3": "licensed under the gnu general public license version 3",
    "lgpl-3": "licensed under the gnu lesser general public license version 3",
    "agpl-3": "licensed under the gnu affero general public license version 3",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license",
    "cc-by-sa": "licensed under the creative commons attribution sharealike license",
    "cc-by-nc": "licensed under the creative commons attribution noncommercial license",
    "cc-by-nc-sa": "licensed under the creative commons attribution noncommercial sharealike license",
}
CONTAINMENT = 0.8
#: Words of a block, at least; short notices are often spread over a longer sentence.
SHORTEST_BLOCK = 24
_VERSION_3 = ["version 3", "license 3", "or 3"]
_NONCOMMERCIAL, _SHAREALIKE = ["noncommercial", "non commercial"], ["sharealike", "share alike"]
#: Words that tell a notice from those of other licenses; a block must have a phrase of each list, whatever else it contains.
DECIDING = {"gpl-3": [_VERSION_3], "lgpl-3": [["lesser"], _VERSION_3], "agpl-3": [["affero"], _VERSION_3], "mpl-2": [["mozilla"]],
            "cc-by-sa": [_SHAREALIKE], "cc-by-nc": [_NONCOMMERCIAL], "cc-by-nc-sa": [_NONCOMMERCIAL, _SHAREALIKE]}

MATCHES = "struct<n_words: bigint, matches: array<struct<label: string, start: bigint, end: bigint, containment: double, phrase: boolean>>>"


@dataclass
class Template:
    label: str
    words: np.ndarray  # hashes in their order in the notice
    containment: float
    phrase: bool  # words must also follow each other
    deciding: list[list[np.ndarray]] = field(default_factory=list)  # a block needs one phrase of each list

    @property
    def width(self) -> int:
        return len(self.words) if self.phrase else max(2 * len(self.words), SHORTEST_BLOCK)


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode() + b"\n", np.uint8)
    return hash_spans(data, *word_bounds(data, ALPHANUMERIC))


def template(label: str, text: str, containment: float, phrase: bool = False, deciding: Sequence[Sequence[str]] = ()) -> Template:
    return Template(label, _hashes(text), containment, phrase, [[_hashes(x) for x in either] for either in deciding])


def _places(hashes: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` follow each other."""
    places = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        places = places[hashes[places + k] == word]
    return places


def _any_between(places: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.searchsorted(places, start) < np.searchsorted(places, end)


class Matcher:
    """Templates indexed by word; words are numbered from the corpus's rarest to its most frequent."""

    def __init__(self, templates: list[Template], frequency: dict[int, int]):
        vocabulary = sorted({int(w) for t in templates for w in t.words}, key=lambda w: (frequency.get(w, 0), w))
        rank = {w: i for i, w in enumerate(vocabulary)}
        self.hashes = np.sort(np.array(vocabulary, np.uint64))
        self.ranks = np.array([rank[int(w)] for w in self.hashes], np.int64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
        self.templates = []
        for t in templates:
            order, own = np.full(len(vocabulary), -1), sorted({rank[int(w)] for w in t.words})
            order[own] = np.arange(len(own))
            self.templates.append((t, order, len(own)))

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of template words, and their ranks."""
        at = np.flatnonzero(self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[slot] == hashes[at]
        return at[same], self.ranks[slot[same]]

    @staticmethod
    def _blocks(places: np.ndarray, order: np.ndarray, stop: np.ndarray, size: int, need: int, width: int) -> tuple[np.ndarray, ...]:
        """Start, end and number of shared words of all blocks that begin with a template word and have ``need`` different ones.

        ``order`` is each word's place in the template's order, rarest first; no block reaches beyond ``stop``.
        """
        end = np.minimum(places + width, stop)
        here, after = np.arange(len(places)), np.searchsorted(places, end)
        rare = np.append(0, np.cumsum(order <= size - need))
        passed = (after - here >= need) & (rare[after] > rare[here])
        start, end, shared = places[passed], end[passed], np.zeros(np.count_nonzero(passed), np.int64)
        for k in range(size):
            if not len(start):
                break
            shared += _any_between(places[order == k], start, end)
            reachable = shared + size - 1 - k >= need
            start, end, shared = start[reachable], end[reachable], shared[reachable]
        return start, end, shared

    def find(self, hashes: np.ndarray, text: np.ndarray, n_texts: int) -> dict[int, list[tuple]]:
        """Matches of each text that has any: every place of a phrase, and each notice with the words that it spans."""
        first = np.searchsorted(text, np.arange(n_texts + 1))
        at, ranks = self.known(hashes)
        stop = first[text[at] + 1]
        phrases, notices = {}, {}
        for t, orders, size in self.templates:
            order = orders[ranks]
            own = order >= 0
            places, need = at[own], math.ceil(t.containment * size - 1e-9)
            start, end, shared = self._blocks(places, order[own], stop[own], size, need, t.width)
            if t.phrase:
                start = start[np.isin(start, _places(hashes, t.words))] if len(start) else start
                for i, place in zip(text[start].tolist(), (start - first[text[start]]).tolist(), strict=True):
                    phrases.setdefault(i, []).append((t.label, place, place + len(t.words), 1.0, True))
                continue
            for either in t.deciding if len(start) else ():
                decided = np.any([_any_between(_places(hashes, x), start, end - len(x) + 1) for x in either], axis=0)
                start, end, shared = start[decided], end[decided], shared[decided]
            if not len(start):
                continue
            fresh = np.append(True, start[1:] >= end[:-1])  # blocks that overlap are one notice; the best of them stands for it
            best = np.lexsort((-shared, np.cumsum(fresh)))[np.flatnonzero(fresh)]
            last = places[np.searchsorted(places, end[best]) - 1]
            for a, b, n in zip(start[best].tolist(), (last + 1).tolist(), shared[best].tolist(), strict=True):
                i = int(text[a])
                notices.setdefault(i, []).append((n, (t.label, a - int(first[i]), b - int(first[i]), n / size, False)))
        for i, found in notices.items():
            phrases.setdefault(i, []).extend(_most_specific(found))
        return phrases


def _most_specific(notices: list[tuple[int, tuple]]) -> list[tuple]:
    """Leaves out notices that overlap one with more shared words, or as many of a shorter template."""
    kept: list[tuple[int, tuple]] = []
    for n, x in sorted(notices, key=lambda m: (m[0], m[1][3]), reverse=True):
        if all(x[2] <= y[1] or y[2] <= x[1] or (n, x[3]) == (m, y[3]) for m, y in kept):
            kept.append((n, x))
    return [x for _, x in kept]


def default_templates() -> list[Template]:
    return [*(template(k, v, 1.0, True) for k, v in PHRASES.items()), *(
        template(k, v, CONTAINMENT, deciding=DECIDING.get(k, ())) for k, v in NOTICES.items())]


def word_frequency(docs: DataFrame, templates: list[Template], text: str = "text") -> dict[int, int]:
    """How often the whole corpus has each template word; at most one row for each comes to the driver."""
    index = Matcher(templates, {})

    def count(batches):
        for batch in batches:
            total = np.zeros(len(index.hashes), np.int64)
            for run in words(batch.column("text"), ALPHANUMERIC):
                total += np.bincount(index.known(run.hashes)[1], minlength=len(total))
            yield pa.RecordBatch.from_pydict({"word": np.arange(len(total)), "n": total})

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    by_rank = dict(zip(index.ranks.tolist(), index.hashes.tolist(), strict=True))
    return {by_rank[r[0]]: r[1] for r in found}


def scan(docs: DataFrame, templates: list[Template], text: str = "text") -> DataFrame:
    """Adds ``n_words`` and ``matches``: label, first word, word after the last, containment, and whether it is a phrase.

    A-Z are lower-cased; words are runs of digits, letters and non-ASCII
    characters.  A null or empty text has no words and no match.  Columns of these
    two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Matcher(templates, word_frequency(docs, templates, text)))

    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        sizes, found = np.zeros(len(texts), np.int64), [[] for _ in range(len(texts))]
        for run in words(texts, ALPHANUMERIC):
            sizes[run.first: run.first + run.n_texts] = np.bincount(run.text, minlength=run.n_texts)
            for i, matches in shared.value.find(run.hashes, run.text, run.n_texts).items():
                found[run.first + i] = [dict(zip(("label", "start", "end", "containment", "phrase"), x, strict=True)) for x in matches]
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                   ("containment", pa.float64()), ("phrase", pa.bool_())]))
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(found, kind)], ["n_words", "matches"])

    return docs.withColumn("_found", matches(F.col(text))).withColumns(
        {"n_words": F.col("_found.n_words"), "matches": F.col("_found.matches")}).drop("_found")


def label_list(matches: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document, with the labels they stand for."""
    found = scan(read_documents(spark, tables_dir).select("doc_id", "text"), default_templates())
    phrases = F.filter("matches", lambda m: m["phrase"])
    starts = F.transform(phrases, lambda m: m["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), label_list(phrases).alias("base_labels"), label_list(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))
