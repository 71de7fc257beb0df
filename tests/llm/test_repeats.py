"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest

from gatehouse.llm import repeats


def plain(rows, window):
    first = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        doc_id = repeats.NO_ID if doc_id is None else doc_id
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < (repeats.NO_ID if doc_id is None else doc_id):
                gone.update(range(i, i + window))
        yield doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def sample(seed, window):
    random.seed(seed)
    small, large = ["a", "b"], [f"w{i}" for i in range(300)]
    passages = [random.choices(large, k=random.randrange(window - 2, 60)) for _ in range(12)]
    passages += [["a"] * 40, ["a", "b"] * 15, random.choices(small, k=60)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(random.randrange(5)):
            words += random.choices(large, k=random.randrange(30))
            passage = random.choice(passages)
            cut = random.randrange(len(passage))
            words += random.choice([passage, passage[cut:], passage[:cut]])
        rows.append((random.randrange(10_000), random.choice([" ", "\n", "\t "]).join(words)))
    rows += [(5, None), (6, ""), (7, "é " * 30), (8, "é " * 12), (None, rows[3][1]), (None, "only here " * 9), rows[4], rows[4]]
    rows += [(rows[8][0], rows[9][1])]  # one id, two texts
    random.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed, window, stretch", [(1, 13, 8_000_000), (2, 13, 600), (3, 5, 1), (4, 8, 3000)])
def test_equals_all_windows(spark, monkeypatch, seed, window, stretch):
    rows = sample(seed, window)
    read = repeats.windows_of

    def short(words):
        inner = read(words)

        def run(batches):
            repeats.STRETCH_CHARS = stretch
            return inner(batches)

        return run

    monkeypatch.setattr(repeats, "windows_of", short)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int").repartition(3)
    got = [tuple(r) for r in repeats.remove_repeats(documents, window).collect()]
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(str, got)) == sorted(map(str, plain(rows, window)))


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
