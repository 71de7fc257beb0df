"""Fingerprints against a bit-by-bit count; components against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
from xxhash import xxh64_intdigest

from gatehouse.llm import components, simhash


def plain_fingerprint(text):
    words = [w.encode().lower() for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    digests = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(d >> bit & 1 for d in digests) > len(digests))


def plain_components(items, linked):
    root = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if linked(items[i], items[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_stars(spark):
    random.seed(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(random.randrange(60), random.randrange(60)) for _ in range(45)]
    pairs += [(500, i) for i in range(501, 540)] + [(7, 7)]
    got = {r.node: r.root for r in components.stars(spark.createDataFrame(pairs, "x long, y long")).collect()}
    nodes = sorted({n for p in pairs for n in p})
    links = set(pairs) | {(b, a) for a, b in pairs}
    want = plain_components(nodes, lambda a, b: (a, b) in links)
    assert {n: nodes[r] for n, r in zip(nodes, want) if nodes[r] != n} == got


def test_links_across_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_CLASSES", 40)
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 250)
    points = set(seeds.tolist())
    for seed in seeds[:120].tolist():  # chains of near points, two bits apart at most
        for _ in range(5):
            seed ^= 1 << int(rng.integers(63)) | 1 << int(rng.integers(63))
            points.add(seed)
    points = sorted(points | {0, 1, 7})
    classes = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    links = simhash.linked_classes(classes)
    assert all((a ^ b).bit_count() <= 64 for a, b in links.collect())
    got = {r.node: r.root for r in components.stars(links).collect()}
    want = plain_components(points, lambda a, b: (a ^ b).bit_count() <= 2)
    assert {p: points[r] for p, r in zip(points, want)} == {p: got.get(p, p) for p in points}


def test_documents(spark):
    text = "The quick brown fox jumps over the lazy dog while other foxes sleep in the warm sun. " * 6
    other = " ".join(f"word{i}" for i in range(80))
    rows = [(9, text), (4, text.upper()), (12, text + "once"), (3, other), (3, other), (None, other), (20, None),
            (21, " \n\t"), (22, ""), (30, "Two words"), (31, "two\twords"), (None, "alone without an id é"), (33, "x")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, fingerprint int")
    got = simhash.near_duplicates(documents).collect()
    marks = [plain_fingerprint(t) for _, t in rows]
    roots = plain_components(marks, lambda a, b: (a ^ b).bit_count() <= 2)
    want = []
    for (doc_id, _), mark, root in zip(rows, marks, roots):
        ids = [d for (d, _), r in zip(rows, roots) if r == root and d is not None]
        want.append((doc_id, mark, min(ids, default=None)))
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.fingerprint % (1 << 64), r.component_id)) for r in got)
    assert simhash.near_duplicates(documents.limit(0)).count() == 0
