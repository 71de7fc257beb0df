"""Chunks against a byte-by-byte cutter, and what fingerprints say of edited texts."""

from __future__ import annotations

import random

from gatehouse.llm import fingerprints as fp


def plain_cuts(data: bytes) -> list[int]:
    ends, start = [], 0
    for end in range(1, len(data) + 1):
        gear = sum(int(fp.GEAR[data[end - 1 - i]]) << i for i in range(min(16, end))) & 0xFFFF
        size = end - start
        mask = fp.RARE if size < fp.USUAL else fp.FREQUENT
        if size >= fp.LEAST and gear & mask == 0 or size == fp.MOST or end == len(data):
            ends.append(end)
            start = end
    return ends


def words(seed, many):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefghié", k=random.randrange(1, 9))) for _ in range(many))


def test_cuts():
    for seed in range(12):
        data = words(seed, 10 * seed * seed).encode() + b"a" * (seed * 97)
        assert fp.cuts(data) == plain_cuts(data)


def test_likeness():
    text, other = words(1, 500), words(2, 500)
    assert fp.likeness(fp.fingerprint(text), fp.fingerprint(text)) == 1
    assert fp.likeness(fp.fingerprint(text), fp.fingerprint(other)) == 0
    assert fp.likeness(fp.fingerprint(text), fp.fingerprint("x" + text)) > 0.95
    assert fp.likeness(fp.fingerprint(text[400:1400]), fp.fingerprint(text)) > 0.9
    assert 0.6 < fp.likeness(fp.fingerprint(text), fp.fingerprint(text[:2000] + other[:1000])) < 0.75
    assert fp.likeness("", "") == 1 and fp.likeness("", fp.fingerprint("a")) == 0


def test_table(spark):
    rows = [(1, "one text " * 9, None, 5), (1, "one text " * 9, "one text " * 9, 5), (None, None, "", 6), (3, "", "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, draft string, near_draft int")
    got = fp.compare_versions(table, "text", ["draft"])
    assert got.columns == ["doc_id", "fingerprint", "draft_fingerprint", "near_draft"]
    assert [r.near_draft for r in got.collect()] == [0, 1, 1, 0]
    assert fp.fingerprints(table).count() == 4 and fp.fingerprints(table.limit(0)).count() == 0
