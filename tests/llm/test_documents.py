"""Operators on documents against plain Python, on small rows made up for the tests.

The rows hold nulls, empty and very long texts, repeated rows and names that
clash with the operators' own columns.
"""

import gc
import hashlib
import os
import random
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from queuecast.llm import bpe, bytetext, components, exact, language, licenses, mixing, near, quality, scoring
from queuecast.llm.stages import Scratch

SCHEMA = "doc_id long, text string, lang string, keep_id string"
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i % 397] + str(i // 397) for i in range(60_000))


def edited(text, *places):
    words = text.split()
    for p in places:
        words[p] = "changed"
    return " ".join(words)


BASE = " ".join(WORDS[:120])
TEXTS = {
    1: BASE, 2: BASE.upper(), 3: edited(BASE, 60), 4: edited(BASE, 5, 110), 5: None, 6: "", 7: "  \n ", 8: "one two", 9: "One two",
    10: LONG, 11: LONG + "x", 12: LONG, 13: "É", 14: "é", 15: " ".join(reversed(WORDS)),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, None, "clash") for i, x in TEXTS.items()]
    return spark.createDataFrame([*rows, rows[0], (None, BASE, None, "clash")], SCHEMA).repartition(3).cache()


def test_exact_copies(docs):
    rows = {r["doc_id"]: r for r in exact.mark_exact_duplicates(docs).collect()}
    keep = {i: r["keep_id"] for i, r in rows.items()}
    assert keep == {1: 2, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7, 8: 9, 9: 9, 10: 12, 11: 11, 12: 12, 13: 13, 14: 14, 15: 15, None: None}
    assert rows[1]["group_size"] == 3 and rows[None]["kept"] and not rows[10]["kept"]
    assert exact.mark_exact_duplicates(docs.limit(0)).count() == 0


def test_near_copies(docs):
    rows = {r["doc_id"]: r for r in near.mark_near_duplicates(docs).collect()}
    group = {i: r["component_id"] for i, r in rows.items()}
    assert {i for i, g in group.items() if g == 1} == {1, 2, 3, 4}
    assert group[8] == group[9] == 8 and group[10] == group[11] == group[12] == 10
    assert [rows[i]["n_shingles"] for i in (5, 6, 7, 8)] == [0, 0, 0, 1] and group[5] == 5 and rows[None]["kept"]
    assert near.mark_near_duplicates(docs.limit(0)).count() == 0


def test_pipeline_drops_copies_by_row(spark):
    near_base = edited(BASE, 60)
    rows = [(5, "twice"), (5, "twice"), (None, "no id"), (None, "no id"), (7, "shared"), (7, "only here"), (9, "shared"),
            (3, BASE), (3, near_base), (None, edited(BASE, 5)), (2, edited(BASE, 110))]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, _pipeline_row long").cache()
    exact_left = corpus_pipeline.drop_exact_copies(spark, docs, "").cache()
    short = [(5, "twice"), (7, "only here"), (9, "shared"), (None, "no id")]
    assert sorted((r[:2] for r in exact_left.collect()), key=str) == sorted([*short, *rows[7:]], key=str)
    left = corpus_pipeline.drop_near_copies(spark, exact_left, "").collect()
    assert sorted((r[:2] for r in left), key=str) == sorted([*short, rows[-1]], key=str)


def test_large_groups_of_near_copies_stay_whole(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 20)
    monkeypatch.setattr(near, "SMALL_NODE", 8)
    rows = [(i, edited(BASE, i % 120)) for i in range(150)] + [(1000 + i, edited(" ".join(reversed(WORDS[:200])), i)) for i in range(60)]
    got = near.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: r["component_id"] for r in got} == {i: 0 if i < 1000 else 1000 for i, _ in rows}


def test_near_copies_are_found_among_many_texts_with_the_same_passage(spark, monkeypatch):
    monkeypatch.setattr(near, "DEEPEST", 1)
    monkeypatch.setattr(near, "SMALL_NODE", 8)
    monkeypatch.setattr(near, "WIDE_NODE", 40)
    monkeypatch.setattr(near, "STILL_SHRINKS", 0)
    own = lambda name, n: " ".join(f"{name}-{k}" for k in range(n))
    rows = []
    for p in range(40):
        shared = own(f"passage{p}", 90)
        rows += [(1000 * p + i, f"{shared} {own(f'{p}-{i}', 120)}") for i in range(100)]
        rows += [(1000 * p + 500 + i, f"{shared} {own(f'pair{p}', 15)} {own(f'end{p}-{i}', 8)}") for i in range(2)]
    got = near.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["id"]: r["component_id"] for r in got} == {i: i - (i % 1000 == 501) for i, _ in rows}


def test_components_in_rounds_and_in_one_task(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(7, 7), (3, 2)], "x long, y long")
    want = {i: 0 if i <= 20 else 21 for i in range(41) if i not in (0, 21)}
    for few in (0, 1000):
        got = components.components(chain, Scratch(spark, "test"), few).collect()
        assert {r["node"]: r["component"] for r in got} == want


def test_language_of_odd_texts_and_probabilities(spark, sf001):
    tables = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(tables.where(~language.held_out()))
    found = language.predict(tables.where(language.held_out() & F.col("lang").isNotNull()), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {(r["lang_pred"], r["score"]) for r in language.predict(odd, model).collect()} == {("und", 0.0)}
    share = 2.0 ** -model.bits.reshape(-1, model.size, len(model.languages)).astype(float)
    share[:, -1] *= 256 - (model.size - 1)
    assert np.allclose(share.sum(1), 1, atol=1e-3)
    assert set(model.contexts.tolist()) <= set(range(len(share))) and len(model.contexts) == model.size ** 2


def test_pipeline_corrects_languages_and_drops_texts_in_none(spark, sf001):
    tables = spark.read.parquet(f"{sf001}/documents.parquet")
    wrong = F.when(F.col("doc_id") % 200 == 0, "de").otherwise(F.col("lang"))
    junk = spark.createDataFrame([(-1, "x|==|~~|" * 40, "en"), (-2, "qJ7/zK0xW+" * 30, "fr")], "doc_id long, text string, lang string")  # made up
    docs = tables.select("doc_id", "text", wrong.alias("lang")).unionByName(junk)
    got = {r["doc_id"]: r["lang"] for r in corpus_pipeline.identify_language(spark, docs, sf001).collect()}
    assert got == {r["doc_id"]: r["lang"] for r in tables.collect()}


def test_code_lengths_equal_those_of_a_plain_coder(spark):
    """Escapes worked out byte by byte with dictionaries, for texts with contexts that were never learned."""
    learned = {"a": ["abab abba", "ab ba"], "b": ["bcbc ccb"]}
    rows = [(i, text, lang) for lang, texts in learned.items() for i, text in enumerate(texts)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["abc", "ccccab", "zz a", ""]
    got = language.code_lengths(pa.array(texts), model)
    for k, name in enumerate(model.languages):
        seen = {}
        for text in learned[name]:
            data = language.START + text.encode()
            for at in range(2, len(data)):
                for n in (0, 1, 2):
                    follow = seen.setdefault(data[at - n: at], {})
                    follow[data[at]] = follow.get(data[at], 0) + 1
        for i, text in enumerate(texts):
            data, bits = language.START + text.encode(), 0.0
            for at in range(2, len(data)):
                out: set[int] = set()
                for n in (2, 1, 0):
                    follow = {x: c for x, c in seen.get(data[at - n: at], {}).items() if x not in out}
                    whole = sum(follow.values()) + len(follow)
                    if data[at] in follow:
                        bits -= np.log2(follow[data[at]] / whole)
                        break
                    bits -= np.log2(len(follow) / whole) if follow else 0
                    out |= set(follow)
                else:
                    bits -= np.log2(1 / (256 - len(seen[b""])))
            assert got[i, k] == pytest.approx(bits, rel=1e-4)


def test_code_lengths_do_not_depend_on_how_texts_are_cut(monkeypatch):
    rng = np.random.default_rng(0)
    size = 4
    model = language.LanguageModel(["a", "b"], np.arange(256) % size, size, rng.random((size ** 3, 2)).astype(np.float32))
    texts = ["", "Ab", None, "xyz" * 50, "é", "end"]
    by_hand = []
    for text in texts:
        data = [b % size for b in language.START + (text or "").lower().encode()]
        by_hand.append(sum((model.bits[(a * size + b) * size + c] for a, b, c in zip(data, data[1:], data[2:], strict=False)),
                           np.zeros(2)))
    for run in (1, 7, 1 << 19):
        monkeypatch.setattr(language, "RUN_BYTES", run)
        assert np.allclose(language.code_lengths(pa.array(texts), model), by_hand, rtol=1e-5)


def test_encoding_equals_the_merge_rule_and_decodes_back(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.broadcast_ranks(docs, path)
    with open(path, "rb") as f:
        plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).select("text", bpe.id_array(F.col("token_ids")).alias("ids"), "decoded").collect()
    assert all(r["ids"] == plain.encode_ordinary(r["text"] or "") and r["decoded"] == (r["text"] or "") for r in rows)
    assert list(bpe.stream_text([b"\xc3", b"\xa9\xf0\x9f", b"\x98\x80\xff"])) == ["", "é", "😀�", ""]


def test_pieces_of_many_texts_are_found_together(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        codec = bpe.Codec(f.read())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=codec.transducer.ranks, special_tokens={})
    signs = [*"  \n\t\'\'stmdrevl aZ09.,-_é中٣²\u0301\u3000\xa0\x85\x1c\0😀", "'re", "'ll"]  # made up: what the split pattern tells apart
    draw = random.Random(1)
    texts = ["", *("".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(3000))]
    encoded = [x.encode() for x in texts]
    data = b"".join(encoded)
    starts = bpe.piece_starts(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, encoded)])).tolist()
    assert [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True)] == [
        piece.encode() for text in texts for piece in regex.findall(bpe.SPLIT_PATTERN, text)]
    for run in (1, 7, 1 << 20):  # short runs cut texts into parts
        monkeypatch.setattr(bpe, "RUN_CHARS", run)
        assert [np.frombuffer(x, "<u4").tolist() for x in codec.encode(texts)] == plain.encode_ordinary_batch(texts)


def test_an_encoder_no_longer_used_is_freed_at_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        codec = bpe.Codec(f.read())
    assert len([*codec.encode(["isn't it", "a" * 2000])]) == 2
    gc.disable()
    try:
        left = weakref.ref(codec.transducer)
        del codec
        assert left() is None
    finally:
        gc.enable()


def test_no_table_as_long_as_the_texts_outlives_a_batch():
    tracemalloc.start()
    try:
        assert sum(len(x.hashes) for x in bytetext.words(pa.array(["a b " * 1_000_000]))) == 2_000_000
        bytetext.release_unused()
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


def test_freed_memory_goes_back_to_the_system():
    def resident():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    bytetext.release_unused()
    before = resident()
    blocks = [b"x" * 100_000 for _ in range(2000)]
    last = blocks[::100]  # blocks still in use keep the heap from shrinking by itself
    del blocks
    bytetext.release_unused()
    assert len(last) == 20 and resident() - before < 50_000_000


def test_quality_of_odd_texts(docs):
    rows = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert (rows[5]["n_words"], rows[5]["kept"], rows[8]["kept"], rows[1]["kept"], rows[10]["kept"]) == (0, False, False, True, True)
    repeats = docs.sparkSession.createDataFrame([("a b c d a b c\nx\nx\n \n ",)], "text string")
    r = quality.measure(repeats).first()
    assert (r["n_repeat_words"], r["n_dup_lines"], r["word_chars"]) == (6, 1, 9)


def test_rules_keep_the_same_texts_in_any_order(docs):
    measured, rules = quality.measure(docs), quality.rules()
    kept = [sorted(str(r[0]) for r in measured.where(~quality.cascade(measured, rules, order)).select("doc_id").collect())
            for order in (list(rules), list(rules)[::-1])]
    assert kept[0] == kept[1]


def test_license_phrases_and_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and the associated documentation files, to deal with the software without any restriction"
    texts = ["x " * 300 + "Under\nthe MIT-License! under the mit license", notice, "the license of mit under", None, "CC BY NC"]
    found = licenses.scan(spark.createDataFrame(enumerate(texts), "id int, text string"), licenses.default_templates())
    got = {r["id"]: [(m["label"], m["start"], m["phrase"]) for m in r["matches"]] for r in found.collect()}
    assert got[0] == [("mit", 300, True), ("mit", 304, True)] and got[4] == [("cc-by-nc", 0, True)]
    assert {m[0] for m in got[1]} == {"mit"} and got[2] == got[3] == []


def test_license_notices_need_their_deciding_words(spark):
    texts = {"Licensed under the GNU General Public License version 2": "", "licensed under the Creative Commons Attribution license": "",
             "This source code form is subject to the terms of the Eclipse Public License": "",
             "Licensed under the GNU General Public License, version 3": "gpl-3", "under the GNU General Public License version 3": "gpl-3",
             "licensed under the Creative Commons Attribution-Share Alike license": "cc-by-sa"}
    found = licenses.scan(spark.createDataFrame([(x,) for x in texts], "text string"), licenses.default_templates())
    assert {r[0]: r[1] for r in found.select("text", licenses.label_list(F.col("matches"))).collect()} == texts


def test_ngrams_and_counts_are_sent_in_few_bytes_and_come_back():
    rng = np.random.default_rng(1)
    gram = np.unique(rng.integers(0, 1 << scoring.HASH_BITS, 200_000, np.uint64))
    low, high = scoring._pack_grams(gram, 0)
    assert (scoring._unpack_grams(low, high, 0) == gram).all() and len(low) < 5 * len(gram)
    counts = np.where(rng.random(10_000) < 0.9, 1, rng.integers(0, 1 << 40, 10_000))
    counts[:3] = 254, 255, 256
    packed = scoring._pack_counts(counts)
    assert (scoring._unpack_counts(packed) == counts).all() and len(packed) < 2 * len(counts)


def test_filter_on_languages_reads_texts_once(spark, capsys):
    docs = spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string")
    language.predict(docs, language.train(docs)).where("lang_pred <> 'und' and code_bits < 100").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_scores_leave_a_document_out_of_its_own_evidence(spark):
    rows = [(1, "a b"), (2, "a b"), (3, "a c"), (4, None), (5, "z")]
    got = {r["id"]: r["log_score"] for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == pytest.approx(np.log(2 / 5) + np.log(1 / 2))
    assert got[3] == pytest.approx(np.log(2 / 5) + np.log(0.4) + np.log(0.4 / 5))
    assert got[4] == 0 and got[5] == pytest.approx(np.log(0.4 / 6))


def test_scores_look_two_words_back(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, "x b d")]
    got = {r["id"]: r["log_score"] for r in scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == pytest.approx(np.log(1 / 6))


def test_rates_reach_the_targets(spark):
    rows = [(i, 100, [0.9, 0.1] if i % 4 else [0.2, 0.8]) for i in range(400)]
    members = spark.createDataFrame(rows, "doc_id long, tokens long, posterior array<double>")
    rated = mixing.fit_rates(members, np.array([0.5, 0.5])).collect()
    total = sum(r["rate"] * np.array(r["posterior"]) for r in rated)
    assert total[0] == pytest.approx(total[1], rel=0.01) and min(r["rate"] for r in rated) >= 0
    assert mixing.fit_rates(members.limit(0), np.array([0.5, 0.5])).count() == 0


def test_mixing_rates_repeated_rows_and_rows_without_id(spark):
    rows = [(i, "good plain prose here" if i % 2 else "bad junk words", "x") for i in range(40)]
    rows += [(3, "good plain prose here", "x"), (None, "good plain prose here", None), (41, None, "x"), (42, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labels = spark.createDataFrame([(i, "clean" if i % 2 else "toxic") for i in range(40)], "doc_id long, domain string")
    got = mixing.mix(docs, labels, {"clean": 1.0}).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[0]) for r in rows)
    assert all((r["rate"] >= 0.5) == (r["domains"]["clean"] > 0.5) for r in got if r["tokens"])
    unlabelled = mixing.mix(docs, labels.limit(0), {"clean": 1.0}).collect()
    assert len(unlabelled) == len(rows) and {r["rate"] for r in unlabelled} == {1.0}
    assert mixing.mix(docs.limit(0), labels, {"clean": 1.0}).count() == 0
    one_domain = mixing.mix(docs, labels.where("domain = 'clean'"), {"clean": 1.0}).collect()
    assert {round(r["rate"], 6) for r in one_domain} == {1.0}


def test_tokens_that_no_merges_lead_to_are_used_for_whole_pieces_only():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abcd": 258, b"wxyz": 259}
    transducer = bpe.Transducer(ranks)
    pieces = [b"abc", b"abcdd", b"bcd", b"wxyzz", b"aabbcc", b"abcd" * 300]
    want = [np.array([ranks[x] for x in transducer.merged(piece)], "<u4").tobytes() for piece in pieces]
    assert transducer.encode(pieces) == want
    assert [b"".join(transducer.encode_long(piece, wait=3)) for piece in pieces] == want
    assert transducer.encode([b"wxyz", b""]) == [np.array([259], "<u4").tobytes(), b""]


def test_pipeline_keeps_documents_that_name_no_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumns({"score": F.lit("own"), "row_id": F.lit(7), "half": F.lit("x")})
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unnamed, sf001).drop(corpus_pipeline.ROW).exceptAll(unnamed).count() == 0
    assert corpus_pipeline.identify_language(spark, unnamed, sf001).count() == docs.count()
    one = docs.withColumn("lang", F.when(F.col("doc_id") < 300, F.col("lang")).otherwise(None)).where("doc_id < 300 or pmod(xxhash64(text), 2) = 0")
    few = one.withColumn("lang", F.when(F.expr("pmod(xxhash64(text), 2) = 0"), F.col("lang")))
    kept = corpus_pipeline.identify_language(spark, few, sf001)
    assert kept.count() > 0.9 * few.count() and kept.where("score <> 'own' or row_id <> 7 or half <> 'x'").count() == 0
    assert corpus_pipeline.identify_language(spark, docs.limit(0), sf001).count() == 0
