"""Hard negatives: rows of another label that score nearly as well with an anchor as one of its positives.

1. Anchors are taken some thousand at a time and joined by a least spanning tree, so that each stands near its parent.
2. Every task walks the tree with its candidates. A parent's score, more or less the length of the edge times the
   candidate's length, bounds the child's score. Only candidates whose bounds reach the scores still looked for are
   scored anew; for the others the bounds go on to the next child.
3. The first walk finds each anchor's positives, the second its negatives in the window below each positive.

All scores returned are exact. Where anchors lie far apart, bounds are wide and most candidates are scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.neighbours import matrix
from gatehouse.llm.shared import settled, table
from gatehouse.session import new_store_root

POSITIVES = 5
NEGATIVES = 3
# A negative's score, as a share of the positive's, in percent.
LEAST_SHARE, GREATEST_SHARE = 50, 95
ANCHORS_AT_ONCE = 2_048
GREATEST_SCORE = 2.0**62

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class Tree(NamedTuple):
    """Anchors with their way through a least spanning tree: ``children[n]`` are (child, edge length), the largest branch last."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    children: list[list[tuple[int, float]]]


def spanning_tree(anchors: pd.DataFrame) -> Tree:
    vectors = matrix(anchors["vector"])
    many = len(vectors)
    nearest, parent = np.full(many, np.inf), np.zeros(many, int)
    order, outside, now = [], np.ones(many, bool), 0
    for _ in range(many):
        order.append(now)
        outside[now] = False
        apart = np.linalg.norm(vectors - vectors[now], axis=1)
        closer = outside & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], now
        now = int(np.where(outside, nearest, np.inf).argmin())
    size, children = np.ones(many, int), [[] for _ in range(many)]
    for n in reversed(order[1:]):
        size[parent[n]] += size[n]
        children[parent[n]].append((n, float(nearest[n])))
    for branch in children:
        branch.sort(key=lambda edge: size[edge[0]])
    return Tree(anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), vectors, children)


def walk(tree: Tree, vectors: np.ndarray, wanted: Callable[[int], tuple[np.ndarray, float, float]]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Score candidates for every anchor: (anchor, indexes, exact scores).

    ``wanted`` gives an anchor's possible candidates, and the least and greatest score looked for. The largest branch comes last, when
    its parent's bounds are no longer needed, so only as many bounds are held as a tree of halves is deep.
    """
    lengths = np.linalg.norm(vectors, axis=1) * (1 + 1e-9)
    scores = vectors @ tree.vectors[0]
    waiting = [(0, 0.0, scores, scores)]
    while waiting:
        anchor, edge, low, high = waiting.pop()
        possible, least, greatest = wanted(anchor)
        if edge:
            low, high = low - edge * lengths, high + edge * lengths
            found = np.flatnonzero(possible & (high >= least) & (low <= greatest))
            scores = vectors[found] @ tree.vectors[anchor] if 2 * len(found) < len(vectors) else (vectors @ tree.vectors[anchor])[found]
            low[found] = high[found] = scores
        else:  # the root, or equal to its parent: the bounds are as good as they were
            unsure = possible & (low < high)
            if unsure.any():
                low, high = low.copy(), high.copy()
                low[unsure] = high[unsure] = vectors[unsure] @ tree.vectors[anchor]
            found = np.flatnonzero(possible & (high >= least) & (low <= greatest))
            scores = low[found]
        yield anchor, found, scores
        waiting += [(child, length, low, high) for child, length in reversed(tree.children[anchor])]


class Best:
    """The first ``many`` candidates found so far, by falling score, then id."""

    def __init__(self, many: int):
        self.many, self.ids, self.scores = many, np.empty(0, np.int64), np.empty(0)

    @property
    def least(self) -> float:
        """The score that a further candidate must reach."""
        return self.scores[-1] if len(self.scores) == self.many else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            ids, scores = np.append(self.ids, ids[good]), np.append(self.scores, scores[good])
            order = np.lexsort((ids, -scores))[:self.many]
            self.ids, self.scores = ids[order], scores[order]


def whole(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -GREATEST_SCORE, GREATEST_SCORE).astype(np.int64)


def first(found: DataFrame, many: int, *group: str) -> DataFrame:
    """The first rows of each group, with their rank; every task has sent no more than ``many`` for one."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= many)


def search(rows: DataFrame, tree: Tree, positives: pd.DataFrame | None = None) -> DataFrame:
    """Each task's best positives of every anchor, or its best negatives below each of the given positives."""
    below: dict[int, list[tuple[int, int]]] = {}
    if positives is not None:
        for anchor, vec_id, score in positives[["anchor_id", "vec_id", "score"]].itertuples(index=False):
            below.setdefault(anchor, []).append((vec_id, score))
    shared = rows.sparkSession.sparkContext.broadcast((tree, below))

    def look(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, below = shared.value
        if positives is None:
            sought = [[(0, 0, -np.inf, np.inf, Best(POSITIVES))] for _ in tree.ids]
        else:
            sought = [[(vec_id, score, score * LEAST_SHARE / 100, score * GREATEST_SHARE / 100, Best(NEGATIVES))
                       for vec_id, score in below.get(anchor, ()) if score >= 0] for anchor in tree.ids.tolist()]
        for batch in batches:
            if batch.empty:
                continue
            ids, labels, vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"])
            nobody = np.zeros(len(ids), bool)

            def wanted(anchor: int) -> tuple[np.ndarray, float, float]:
                if not sought[anchor]:
                    return nobody, 0.0, 0.0
                same = labels == tree.labels[anchor]
                possible = same & (ids != tree.ids[anchor]) if positives is None else ~same
                return (possible, min(max(low, best.least) for _, _, low, _, best in sought[anchor]),
                        max(high for _, _, _, high, _ in sought[anchor]))

            for anchor, found, scores in walk(tree, vectors, wanted):
                for _, _, low, high, best in sought[anchor] if len(found) else ():
                    inside = (scores >= low) & (scores <= high)
                    best.add(ids[found[inside]], scores[inside])
        for anchor, targets in zip(tree.ids.tolist(), sought):
            for vec_id, score, _, _, best in targets:
                yield pd.DataFrame({"anchor_id": anchor, "positive_id": vec_id, "positive_score": score, "vec_id": best.ids,
                                    "score": whole(best.scores)})

    return rows.mapInPandas(look, FOUND)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Up to ``NEGATIVES`` hard negatives for each of an anchor's first ``POSITIVES`` positives.

    ``vectors`` has vec_id, label and vector, whose components are whole numbers; other columns may serve ``is_anchor`` only. A score is an
    inner product (exact below 2**53); higher ones come first, ties by smaller vec_id. An anchor's positives are the first other rows of its
    label; negatives have another label and a score of ``LEAST_SHARE`` to ``GREATEST_SHARE`` percent of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows with a null id, label, vector or
    component, or a non-finite one, take no part. Of several rows under one id, the least by label and vector counts. Vectors of different
    lengths are never compared.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("asks"))
    rows = settled(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "asks")).alias("r")).select("vec_id", "r.*"))
    path = f"{new_store_root(spark, 'negatives')}/found"
    spark.createDataFrame([], FOUND).write.parquet(path)
    length = F.size("vector")
    for many in rows.where("asks").groupBy(length.alias("length")).count().orderBy("length").collect():
        candidates, blocks = rows.where(length == many["length"]), -(-many["count"] // ANCHORS_AT_ONCE)
        for block in range(blocks if many["length"] else 0):
            anchors = candidates.where(F.col("asks") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if anchors.empty:
                continue
            tree = spanning_tree(anchors.sort_values("vec_id"))
            positives = first(search(candidates, tree), POSITIVES, "anchor_id").toPandas()
            negatives = first(search(candidates, tree, positives), NEGATIVES, "anchor_id", "positive_id")
            negatives.drop("rank").write.mode("append").parquet(path)
    return first(spark.read.schema(FOUND).parquet(path), NEGATIVES, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding, over vectors in steps of 1/256. Each seventh row stands in for a wrongly labelled one."""
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.when(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))),
               F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
