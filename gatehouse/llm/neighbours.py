"""Nearest neighbours by inner product, searched along several Hilbert curves.

1. Vectors are projected to a few dimensions in ``CURVES`` ways, each shifted by its own offset, and a Hilbert curve orders
   each projection. What is near on any of the curves is a candidate.
2. How far to look along the curves is measured, not guessed: for some queries the true
   neighbours are found among all rows, and the window is made as wide as ``RECALL`` of them needs.
   Vectors with structure need narrow windows; pure noise needs nearly the whole curve.
3. Each curve is cut into ranges of a window's width. A query visits its own range and those beside it,
   where exact products are taken. The best of all ranges and curves are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.shared import table

CURVES = 4
DIMENSIONS = 8
BITS = 7
NEAREST = 20
RECALL = 0.97
FITTED = 20_000  # sampled vectors that shape the curves
MEASURED = 100  # queries whose true neighbours set the window
NARROWEST = 1 / 4096
ROWS_PER_TASK = 65_536


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (rows of coordinates below 2**bits) on a Hilbert curve."""
    axes = [column.astype(np.uint64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for n, axis in enumerate(axes):
            turned = axis >> np.uint64(bit) & np.uint64(1) == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[n] = axis ^ swap  # for the first axis, swap is 0
            axes[0] = axes[0] ^ np.where(turned, low, swap)
    for n in range(1, len(axes)):
        axes[n] = axes[n] ^ axes[n - 1]
    flip = np.zeros(len(cells), np.uint64)
    for bit in range(1, bits):
        flip ^= np.where(axes[-1] >> np.uint64(bit) & np.uint64(1) == 1, np.uint64((1 << bit) - 1), np.uint64(0))
    key = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << np.uint64(1) | (axis ^ flip) >> np.uint64(bit) & np.uint64(1)
    return key


class Curves:
    """Several Hilbert orderings of vectors, fitted on a sample.

    A further coordinate makes all vectors equally long, so that the largest product with a query is the
    smallest distance from it.
    """

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest
        rng = np.random.default_rng(11)
        whole = self.lengthened(sample)
        self.middle = whole.mean(0)
        main = np.linalg.svd(whole - self.middle, full_matrices=False)[2][:CURVES * DIMENSIONS]
        # Short vectors have too few directions for all curves; then these are turned again.
        each = min(DIMENSIONS, len(main))
        turns = [np.linalg.qr(rng.standard_normal((len(main), len(main))))[0] for _ in range(-(-CURVES * each // len(main)))]
        self.directions = np.split(np.vstack([turn @ main for turn in turns])[:CURVES * each].T, CURVES, axis=1)
        self.offsets = [rng.integers(0, 1 << BITS - 2, part.shape[1]) for part in self.directions]
        steps = np.linspace(0, 1, 3 * (1 << BITS - 2) + 1)[1:-1]  # room for the offset
        self.steps = [np.quantile((whole - self.middle) @ part, steps, axis=0) for part in self.directions]
        self.order = [np.sort(keys) for keys in self.keys(sample)]

    def lengthened(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        if queries:
            return np.hstack([vectors * (self.longest / lengths), np.zeros_like(lengths)])
        return np.hstack([vectors, np.sqrt(np.maximum(self.longest**2 - lengths**2, 0))])

    def keys(self, vectors: np.ndarray, queries: bool = False) -> Iterator[np.ndarray]:
        whole = self.lengthened(vectors, queries) - self.middle
        for part, steps, offset in zip(self.directions, self.steps, self.offsets):
            places = whole @ part
            cells = [np.searchsorted(steps[:, n], places[:, n]) + offset[n] for n in range(places.shape[1])]
            yield hilbert_keys(np.stack(cells, 1), BITS)

    def positions(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Where vectors stand on each curve, from 0 to 1, as the share of the sample before them."""
        found = [np.searchsorted(order, keys) / len(order) for order, keys in zip(self.order, self.keys(vectors, queries))]
        return np.stack(found, 1)


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best(query: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, nearest: int) -> tuple:
    """Indexes and exact products of a query's nearest rows; ``ids`` ascend, ``rough`` are products as a matrix gave them."""
    rough = np.where(ids == query_id, -np.inf, rough)
    least = np.partition(rough, -nearest)[-nearest] if len(rough) > nearest else -np.inf
    if np.isfinite(least):
        least -= 1e-9 * max(1.0, abs(least))
    found = np.flatnonzero((rough >= least) & (ids != query_id))
    exact = (vectors[found] * query).sum(1)  # the same for equal vectors, wherever they stand
    order = np.argsort(-exact, kind="stable")[:nearest]
    return found[order], exact[order]


def usable(vector: Column) -> Column:
    """Vectors without null or non-finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def true_neighbours(vectors: DataFrame, queries: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The nearest of all rows for a few queries: (query_id, vec_id, vector)."""
    asked, asked_ids = matrix(queries["vector"]), queries["vec_id"].tolist()

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            batch = batch.sort_values("vec_id")
            there, ids = matrix(batch["vector"]), batch["vec_id"].to_numpy()
            for query, query_id, rough in zip(asked, asked_ids, asked @ there.T):
                found, exact = best(query, query_id, ids, there, rough, nearest)
                yield batch.iloc[found].assign(query_id=query_id, score=exact)[["query_id", "vec_id", "vector", "score"]]

    near = vectors.mapInPandas(search, "query_id long, vec_id long, vector array<double>, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= nearest).toPandas()


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows by inner product for every row that ``is_query`` picks.

    ``vectors`` has vec_id and vector; other columns may serve ``is_query`` only. Returns query_id, rank (from 1), vec_id and score
    (in double precision), ties to the smaller vec_id. A query never finds its own id. Rows
    without id, and vectors that are null, zero, hold null or non-finite components or are not as long as most, take no part.
    Equal rows count once.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"),
        is_query.alias("asks"))
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("many"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"))
    usual = sizes.orderBy(F.desc("many"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    many, vectors = usual["many"], vectors.where(F.size("vector") == usual["size"])
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    sample = vectors.where(drawn <= int(min(1.0, FITTED / many) * (1 << 30))).toPandas().sort_values("vec_id")
    if sample.empty:
        sample = vectors.limit(1).toPandas()
    curves = Curves(matrix(sample["vector"]), float(usual["longest"]) ** 0.5)

    some = vectors.where("asks").orderBy(drawn, "vec_id").limit(MEASURED).toPandas()
    width = 1.0
    if len(some):
        truth = true_neighbours(vectors, some, nearest)
        if len(truth):
            asked = curves.positions(matrix(some["vector"]), queries=True)
            row = {query_id: n for n, query_id in enumerate(some["vec_id"])}
            apart = np.abs(curves.positions(matrix(truth["vector"])) - asked[[row[q] for q in truth["query_id"]]]).min(1)
            width = max(float(np.quantile(apart, RECALL, method="higher")), NARROWEST)
    ranges = max(1, int(1 / width))
    # From the sample: how many tasks share a range, so that a frequent vector does not fill one.
    held = np.stack([np.bincount((p * ranges).astype(int).clip(0, ranges - 1), minlength=ranges)
                     for p in curves.positions(matrix(sample["vector"])).T])
    shares = 1 + (held / len(sample) * many // ROWS_PER_TASK).astype(int)

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            at = (curves.positions(matrix(batch["vector"])) * ranges).astype(int).clip(0, ranges - 1)
            queries = batch[batch["asks"]]
            to = (curves.positions(matrix(queries["vector"]), True) * ranges).astype(int).clip(0, ranges - 1) if len(queries) else None
            for curve in range(CURVES):
                share = batch["vec_id"].to_numpy() % shares[curve][at[:, curve]]
                yield batch.assign(curve=curve, range=at[:, curve], share=share, asks=False)
                for step in (-1, 0, 1) if len(queries) else ():
                    there = to[:, curve] + step
                    inside = (there >= 0) & (there < ranges)
                    visits, there = queries[inside], there[inside]
                    for share in range(shares[curve].max()):
                        some = shares[curve][there] > share
                        yield visits[some].assign(curve=curve, range=there[some], share=share)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        there = rows[~asks].drop_duplicates("vec_id").sort_values("vec_id")
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(there) and asks.any():
            ids, held = there["vec_id"].to_numpy(), matrix(there["vector"])
            queries = rows[asks]
            for at in range(0, len(queries), 256):
                block = queries[at:at + 256]
                asked = matrix(block["vector"])
                for query, query_id, rough in zip(asked, block["vec_id"], asked @ held.T):
                    near, exact = best(query, query_id, ids, held, rough, nearest)
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near], "score": exact}))
        return pd.concat(found)

    sent = vectors.mapInPandas(send, "vec_id long, vector array<double>, asks boolean, curve int, range int, share int")
    near = sent.groupBy("curve", "range", "share").applyInPandas(search, schema)
    merged = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, tables_dir, "embeddings", "vec_id", "embedding").withColumnRenamed("embedding", "vector")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
