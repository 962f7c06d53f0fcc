"""Salvage of damaged archives, and the round trip of conversations; all rows are made up for the tests."""

import gzip

from queuecast.llm import chat, warc

PAGES = [(f"urn:page:{i}", f"http://example.org/{i}", b"<p>%d</p>" % i * 50) for i in range(5)]


def members():
    return [gzip.compress(warc.record(i, u, p, None)) for i, u, p in PAGES]


def summary(data):
    return [(x.gap is None, x.headers.get("warc-record-id")) for x in warc.salvage(data)]


def test_damaged_members_become_gaps():
    parts = members()
    parts[2] = parts[2][:60] + b"\0\0\0\0" + parts[2][64:]  # deliberately corrupted
    found = list(warc.salvage(b"".join(parts[:4]) + parts[4][:-9]))
    assert [x.gap is None for x in found] == [True, True, False, True, False]
    assert found[2].offset == len(parts[0] + parts[1]) and sum(x.length for x in found) == len(b"".join(parts)) - 9


def test_whole_records_of_a_damaged_member_are_kept():
    one = gzip.compress(b"".join(warc.record(*page, None) for page in PAGES), compresslevel=0)
    whole = [(True, f"<urn:page:{i}>") for i in range(4)]
    bad = one[:-40] + b"\0\0\0\0" + one[-36:]  # deliberately corrupted
    for data in (bad, one[:-60]):
        assert summary(data) == [*whole, (False, None)]
        assert summary(b"junk" + data + members()[4]) == [(False, None), *whole, (False, None), (True, "<urn:page:4>")]


def test_damaged_plain_records_become_gaps():
    plain = [gzip.decompress(x) for x in members()]
    plain[1] = plain[1].replace(b"<p>1", b"<p>9", 1)  # deliberately corrupted
    assert summary(b"junk" + b"".join(plain)) == [(False, None), (True, "<urn:page:0>"), (False, None)] + [
        (True, f"<urn:page:{i}>") for i in (2, 3, 4)]
    assert list(warc.salvage(b"")) == []


def test_archives_round_trip(spark, scratch):
    rows = [*PAGES, ("urn:page:5", None, None), ("urn:page:6", "u", bytes(17 << 20))]
    df = spark.createDataFrame([(*r, None) for r in rows] + [("urn:page:7", "u", PAGES[0][2], "urn:page:0")],
                               "record_id string, uri string, payload binary, refers_to string")
    warc.write_archives(df, f"{scratch}/warc")
    got = {r["record_id"]: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    assert {k: bytes(r["payload"]) for k, r in got.items() if r["record_type"] == "response"} == {i: p or b"" for i, _, p in rows}
    assert got["urn:page:7"]["refers_to"] == "urn:page:0" and got["urn:page:7"]["payload"] is None


def test_conversations_in_small_windows_come_back_whole(spark):
    turns = [(1, 0, "system", "be <|im_end|> brief"), *((1, i, ("assistant", "user")[i % 2], f"text {i} <\\| " * i) for i in range(1, 30)),
             (2, 0, None, None), (2, 0, "a\nb", "<|"), (None, 1, "assistant", "x"), (3, 1, "user", "y" * 5000), (3, 2, "assistant", "z")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(df, budget=300, history=60).cache()
    back = {r["conv_id"]: r for r in chat.read_windows(windows).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [t[2:] for t in turns[:30]]
    assert list(back[1]["learned"]) == [t[3] for t in turns[:30] if t[2] == "assistant"]
    assert [tuple(t) for t in back[2]["turns"]] == [("", ""), ("a\nb", "<|")] and back[None]["learned"] == ["x"]
    later = windows.where("conv_id = 1 and window > 0").collect()
    assert len(later) > 3 and all(w["formatted"].startswith("<|im_start|>system") and w["n_repeated"] >= 1 for w in later)
