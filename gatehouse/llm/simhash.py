"""Near-duplicate documents by SimHash, compared through a vantage-point tree.

1. A document's word shingles vote on the 64 bits of its fingerprint.
2. Equal fingerprints are one class. The tree splits the classes by their Hamming distance to vantage
   points: each leaf is a shard of classes. By the triangle inequality, a class can only have links
   across a split if its own distance is within the link distance of the radius; just these
   classes visit the other side as guests.
3. Each shard compares its own classes with one another and with its guests, and returns
   a forest that connects the linked ones. Forests are joined up to components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.components import stars
from gatehouse.llm.shared import send_fewer_texts, settled, table

SHINGLE_WORDS = 3
MOST_BITS = 2
SHARD_CLASSES = 4096
TREE_SAMPLE = 65_536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: a bit is set if over half of its shingles' XXH64 digests have it.

    Only A-Z are lower-cased. Words lie between ASCII blanks; a text with fewer words than a shingle is one
    shingle, one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    parts = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digests = np.fromiter((xxh64_intdigest(b" ".join(p), 42) for p in parts), "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(digests), 65_536):
        votes += np.unpackbits(digests[at:at + 65_536].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(2 * votes > len(digests), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row; the fingerprint's 64 bits as a signed long."""

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    send_fewer_texts(documents)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(mark, "doc_id long, fingerprint long")


class Split(NamedTuple):
    vantage: np.uint64
    radius: int
    inside: Split | int
    outside: Split | int


def grow(sample: np.ndarray, depth: int, shards: list[int]) -> Split | int:
    """A vantage-point tree over sampled fingerprints; its leaves are the numbers of shards."""
    for vantage in sample[:8] if depth else []:
        distance = np.bitwise_count(sample ^ vantage)
        radius = int(np.median(distance))
        inside = distance <= radius
        if inside.all():
            radius -= 1
            inside = distance <= radius
        if inside.any():
            return Split(vantage, radius, grow(sample[inside], depth - 1, shards), grow(sample[~inside], depth - 1, shards))
    shards.append(len(shards))
    return shards[-1]


def visit(node: Split | int, points: np.ndarray, guest: np.ndarray, most_bits: int) -> Iterator[tuple]:
    """(shard, points, guest) for each shard that some of the points belong to or visit."""
    if not len(points):
        return
    if isinstance(node, int):
        yield node, points, guest
        return
    distance = np.bitwise_count(points ^ node.vantage).astype(np.int64)
    inside = distance <= node.radius
    near = inside | (guest & (distance - most_bits <= node.radius))
    # Of two linked classes on either side, the inner one visits the outer one's shards.
    far = ~inside | (distance + most_bits > node.radius)
    yield from visit(node.inside, points[near], guest[near], most_bits)
    yield from visit(node.outside, points[far], (guest | inside)[far], most_bits)


def forest(points: np.ndarray, guest: np.ndarray, most_bits: int, block: int = 128) -> np.ndarray:
    """For each point, the index of one point that all points linked with it, near or far, share."""
    root = np.arange(len(points))
    own = np.flatnonzero(~guest)
    for at in range(0, len(own), block):
        mine = own[at:at + block]
        i, j = np.nonzero(np.bitwise_count(points[mine, None] ^ points[None, :]) <= most_bits)
        i = mine[i]
        while (apart := root[i] != root[j]).any():
            i, j = i[apart], j[apart]
            np.minimum.at(root, np.maximum(root[i], root[j]), np.minimum(root[i], root[j]))
            while (up := root[root] != root).any():
                root[up] = root[root[up]]
    return root


def linked_classes(classes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links that connect all distinct fingerprints at ``most_bits`` or fewer differing bits.

    ``classes`` has distinct longs in ``fingerprint``. The tree is fitted on about ``TREE_SAMPLE`` of them at most; every class is compared.
    """
    many = classes.count()
    share = min(1.0, TREE_SAMPLE / max(many, 1))
    sample = classes.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30))).toPandas()
    sample = np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    np.random.default_rng(5).shuffle(sample)
    depth = min(int(np.ceil(np.log2(max(many / SHARD_CLASSES, 1)))), int(np.log2(TREE_SAMPLE)) - 3)
    tree = grow(sample, depth, [])

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for shard, there, guest in visit(tree, points, np.zeros(len(points), bool), most_bits):
                yield pd.DataFrame({"shard": shard, "fingerprint": there.view(np.int64), "guest": guest})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        points = rows["fingerprint"].to_numpy(np.int64)
        root = forest(points.view(np.uint64), rows["guest"].to_numpy(bool), most_bits)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"fingerprint": points[linked], "other": points[root[linked]]})

    sent = classes.select("fingerprint").mapInPandas(send, "shard int, fingerprint long, guest boolean")
    return sent.groupBy("shard").applyInPandas(compare, "fingerprint long, other long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """Fingerprint and component of every document.

    Reads doc_id and text. Returns doc_id, fingerprint (signed long) and component_id: the
    smallest doc_id reachable over links of at most ``most_bits`` differing bits, itself included. Null
    and blank texts have fingerprint 0 and are linked like others. Rows without doc_id get
    a component too, but never name one (null if none in it has an id). Repeated rows are kept.
    """
    marked = settled(fingerprints(documents, shingle_words))
    classes = settled(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = stars(linked_classes(classes, most_bits)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate documents, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
