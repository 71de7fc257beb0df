"""Piece counts against greedy splitting that tries every length."""

from __future__ import annotations

import json
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from gatehouse.llm import token_counts
from gatehouse.llm.token_counts import WORD_END, PieceCounts


def greedy(word: str, vocabulary: set[str]) -> int:
    many = at = 0
    while at < len(word):
        for end in range(len(word), at, -1):
            if word[at:end] + (WORD_END if end == len(word) else "") in vocabulary:
                break
        else:
            return 1
        many, at = many + 1, end
    return many


PIECES = st.tuples(st.text("abc", min_size=1, max_size=5), st.booleans()).map(lambda p: p[0] + WORD_END * p[1])


@settings(max_examples=400, deadline=None)
@given(st.sets(PIECES, max_size=25), st.lists(st.text("abc", min_size=1, max_size=14), max_size=12), st.booleans())
def test_equals_greedy_splitting(vocabulary, words, letters):
    if letters:
        vocabulary |= {"a", "b", "c", f"a{WORD_END}", f"b{WORD_END}", f"c{WORD_END}"}
    counts = PieceCounts(vocabulary)
    assert [counts.pieces(w) for w in words] == [greedy(w, vocabulary) for w in words]


def test_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        vocabulary = set(json.load(file)["model"]["vocab"])
    random.seed(1)
    words = ["".join(random.choices("etaoinshrdlu", k=random.randrange(1, 16))) for _ in range(400)]
    rows = [(1, " ".join(words)), (2, None), (3, ""), (4, " \n "), (None, "One  TWO\tthree"), (5, "x" * 5000), (5, "x" * 5000),
            (6, "don't pay 25€!")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_words int")
    got = [tuple(r) for r in token_counts.count_tokens(table).collect()]
    split = [[(t or "").lower()] if i > 6 else (t or "").lower().split() for i, (_, t) in enumerate(rows)]
    assert got[:7] == [(d, len(s), sum(greedy(w, vocabulary) for w in s)) for (d, _), s in zip(rows[:7], split)]
    # don, ', t, pay, 2, 5, and the marks "€!" as bytes
    assert got[7][:2] == (6, 3) and got[7][2] >= 7
    assert token_counts.count_tokens(table.limit(0)).count() == 0
