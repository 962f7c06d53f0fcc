"""License notices against a brute-force join, on texts made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from queuecast.llm import licenses

CLAUSES = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
           "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
           "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
           "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
NAMES = ("Neither the name of Example nor the names of its contributors may be used to endorse or promote products derived from this "
         "software without specific prior written permission.")
GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
         "(the Software), to deal with the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
         "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
         "so, subject to the following conditions: ")
GNU = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software "
       "Foundation, either version 3 of the License, or (at your option) any later version")
NOTICES = {
    CLAUSES: "bsd-2", CLAUSES + "3. " + NAMES: "bsd-3", GRANT: "mit", GRANT + CLAUSES.split(": ", 1)[1] + NAMES: "ncsa",
    GNU.format(""): "gpl-3", GNU.format("Lesser "): "lgpl-3", GNU.format("Affero "): "agpl-3",
    "licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "licensed under the Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "under the GNU Lesser General Public License version 2.1": "",
}


def labels(spark, texts, templates=None):
    found = licenses.scan(spark.createDataFrame(enumerate(texts), "i int, text string"), templates or licenses.default_templates())
    return [r[0] for r in found.orderBy("i").select(licenses.label_list(F.col("matches"))).collect()]


@pytest.mark.parametrize("words_before", [0, 5, 6, 17])
def test_related_licenses_are_told_apart_at_any_position(spark, words_before):
    texts = ["word " * words_before + x + " and more" * 30 for x in NOTICES]
    assert labels(spark, texts) == list(NOTICES.values())


def test_two_notices_in_one_text_both_count(spark):
    assert labels(spark, [GRANT + "filler " * 300 + CLAUSES, CLAUSES * 2]) == ["bsd-2,mit", "bsd-2"]


def test_every_block_that_contains_enough_is_found(spark):
    draw = random.Random(5)
    notice = "a b c d e f g h a b".split()
    texts = [" ".join(draw.choices("abcdefghuvwxyz", k=draw.randrange(60))) for _ in range(600)]
    need, width = 7, max(2 * len(notice), licenses.SHORTEST_BLOCK)
    blocks = lambda words: (words[i: i + width] for i in range(max(1, len(words))))
    want = ["x" if any(len(set(notice) & set(block)) >= need for block in blocks(text.split())) else "" for text in texts]
    assert 50 < want.count("x") < 550
    assert labels(spark, texts, [licenses.template("x", " ".join(notice), 0.8)]) == want


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices(["under", "the", "mit", "license", "cc", "by", "nc"], k=draw.randrange(400))) for _ in range(50)]
    found = licenses.scan(spark.createDataFrame([*enumerate(texts), (50, None)], "i int, text string"), licenses.default_templates())
    got = {r["i"]: sorted((m["label"], m["start"]) for m in r["matches"] if m["phrase"]) for r in found.collect()}
    for i, text in enumerate(texts):
        words = text.split()
        assert got[i] == sorted((label, at) for label, phrase in licenses.PHRASES.items() for at in range(len(words))
                                if words[at: at + len(phrase.split())] == phrase.split())
    assert got[50] == []


def test_no_rows(spark):
    assert labels(spark, []) == []
