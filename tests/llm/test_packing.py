"""Packing against the tokenizer run on whole texts, and its plan against a plain best fit."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gatehouse.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
KNOWN = packing.WordIds(PATH)
TOKENIZER = Tokenizer.from_file(PATH)


def best_fit(lengths: list[int], capacity: int) -> int:
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=120))
def test_plan_uses_as_many_sequences_as_best_fit(lengths):
    counts, held = Counter(lengths), defaultdict(list)
    placed = Counter()
    for length, first, until, each, sequence, used in packing.plan_sequences(counts, 50):
        placed[length] += until - first
        for n in range(until - first):
            held[sequence + n // each].append((used + n % each * length, length))
    assert placed == counts
    assert len(held) == best_fit(lengths, 50)
    for parts in held.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 50


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aBßÀ.).!$1½ 's\n\t ́éΣς9|<>.&한 ")), max_size=40))
def test_ids_word_by_word_equal_ids_of_the_whole_text(text):
    text += random.choice(["", "<|endoftext|>", " don't"])
    whole = TOKENIZER.encode(text, add_special_tokens=False).ids
    assert KNOWN.of_text(text) == b"".join(i.to_bytes(4, "little") for i in whole)


@pytest.mark.parametrize("capacity", [8, 64])
def test_packing_odd_rows(spark, capacity):
    texts = [None, "", "one two", "one two", "word " * 300, "Don't stop.\n", "é" * 90] + ["same length here"] * 40
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1), (2, "one two", 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    pieces = packing.cut_documents(documents, PATH, capacity)
    got = packing.pack_pieces(pieces, capacity).collect()
    encode = TOKENIZER.encode
    want = Counter()
    for doc_id, text, _ in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            part = b"".join(i.to_bytes(4, "little") for i in ids[at:at + capacity])
            want[doc_id, piece, at, len(part) // 4, zlib.crc32(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in got) == want
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for _, n in sorted(parts)[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    assert len(held) == best_fit([r.length for r in got], capacity)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.cut_documents(none, PATH)).count() == 0
