"""The mix against its own promises: targets, repeats, even spread over the schedule."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from gatehouse.llm import mixing


def test_share_out():
    assert mixing.share_out([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    # The first source may give 30 words at most; the others share the rest two to one.
    assert mixing.share_out([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert mixing.share_out([0, 8], [5, 2]) == [0.0, 8.0]
    assert mixing.share_out([], []) == []


ROWS = (
    [(i, "a few words " * (1 + i % 9), "big", 1) for i in range(300)]
    + [(1000 + i, "x " * 40, "mid", 1) for i in range(20)]
    + [(2000, "tiny source", "Small", 1), (2001, None, "mid", 1), (2002, " \n", "blank", 1)]
    + [(2003, "without a source", None, 1), (2003, "without a source", None, 1), (None, "without an id", "mid", 1)]
)


@pytest.mark.parametrize("block_words", [7, 500])
def test_mix(spark, block_words):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, source string, size long")
    laid, parts = mixing.mix(documents, block_words=block_words)
    laid, parts = laid.collect(), parts.collect()
    assert len(laid) == len(ROWS)
    assert sorted(r.size for r in laid) == sorted(len(re.findall(mixing.WORD, t or "")) for _, t, _, _ in ROWS)
    size = {r.row_id: r.size for r in laid if r.size}
    taken, seen, by_slot = defaultdict(int), set(), defaultdict(int)
    for p in parts:
        taken[p.row_id] += p.words
        by_slot[p.slot] += p.words
        assert 0 <= p.word and p.word + p.words <= size[p.row_id] and p["pass"] < 3
        words = {(p.row_id, p["pass"], w) for w in range(p.word, p.word + p.words)}
        assert not words & seen
        seen |= words
    assert max(by_slot.values()) <= block_words
    for no in {r.source_no for r in laid}:
        rows = [r for r in laid if r.source_no == no]
        assert rows[0].source_size == sum(r.size for r in rows)
        given = sum(taken[r.row_id] for r in rows if r.size)
        assert given == min(3 * rows[0].source_size, block_words * len({p.slot for p in parts if p.row_id.source_no == no}))
        assert abs(given - rows[0].target) <= 2 * block_words
    # Again, from other partitions: the same mix.
    again = mixing.mix(documents.repartition(5), block_words=block_words)[1].collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, parts))


def test_no_words(spark):
    documents = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id long, text string, source string")
    laid, parts = mixing.mix(documents)
    assert laid.count() == 2 and parts.count() == 0
    assert mixing.mix(documents.limit(0))[0].count() == 0


def test_slots_are_short_enough_for_small_sources(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, source string, size long")
    laid, parts = mixing.mix(documents)
    given = {r.source_no: r.words for r in parts.groupBy("row_id.source_no").sum("words").toDF("source_no", "words").collect()}
    for r in laid.where("size > 0").select("row_id.source_no", "target").distinct().collect():
        assert abs(given[r.source_no] - r.target) <= max(2, r.target / 100)


def test_the_schedule_decides_what_is_taken(spark):
    documents = spark.createDataFrame([(i, "word " * 10, source) for i in range(40) for source in "ab"], "doc_id long, text string, source string")
    usual, halves = (mixing.mix(documents, weights=(5, 3), step=step)[1] for step in (mixing.GOLDEN, 0.5))
    shares = [{r.source_no: r.words for r in parts.groupBy("row_id.source_no").sum("words").toDF("source_no", "words").collect()}
              for parts in (usual, halves)]
    # Points that move on by a half are 0 and 0.5, which both lie in the first source's share.
    assert abs(shares[0][0] - 500) <= 3 and sum(shares[0].values()) == 800
    assert shares[1] == {0: 800}


def test_documents_come_in_the_order_of_their_slots(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, source string, size long")
    laid, parts = mixing.mix(documents)
    taken = [(r.doc_id, r.text) for r in mixing.take(documents).collect()]
    first = {r.doc_id: r.slot for r in parts.groupBy("row_id").agg({"slot": "min"}).toDF("row_id", "slot").join(laid, "row_id").collect()}
    once = list(dict.fromkeys(doc_id for doc_id, _ in taken if doc_id in range(300)))
    assert len(once) > 100 and once == sorted(once, key=first.get)
