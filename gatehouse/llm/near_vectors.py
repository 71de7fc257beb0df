"""Near-duplicate vectors of equal labels, linked through product-quantised inverted lists.

1. Equal vectors are one class, so that copies cost one row. Centres fitted on a sample deal the classes out to lists.
   A residual from its centre is kept as one code for each stretch of components, with the length of what the codes leave out.
2. Two linked vectors in different lists lie on both sides of the plane between the lists' centres, so one of them is within half
   a link's length of it. Only such vectors visit the other list. A link has a random direction in many
   dimensions, so that hardly any runs straight across: ``SPREAD`` standard deviations of the usual share are looked for.
3. In a list, table look-ups give a visitor's distance from every code. Less what the code leaves out, this is never more than
   the true distance, so no link is lost here; exact cosines decide about the rest.
4. Vectors within half a link's length of their centre are all linked with one another. They are
   counted without a comparison, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.components import stars
from gatehouse.llm.neighbours import matrix, usable
from gatehouse.llm.shared import settled, table

LEAST_COSINE = 0.93
SPREAD = 4.5
FITTED = 20_000  # sampled vectors that shape lists and codes
LIST_ROWS = 1_000
MOST_LISTS = 1_024
STRETCH = 8  # components that share a code
CODES = 256
HELD_ROWS = 4_096  # of a list in one task
NUMBERS_AT_ONCE = 1 << 22
SLACK = 1e-9


def k_means(rows: np.ndarray, many: int, rounds: int = 8) -> np.ndarray:
    """At most ``many`` centres of the rows, the same for the same rows."""
    centres = np.unique(rows[np.random.default_rng(5).permutation(len(rows))[:many]], axis=0)
    for _ in range(rounds):
        nearest = np.argmin((centres**2).sum(1) - 2 * rows @ centres.T, axis=1)
        order = np.argsort(nearest, kind="stable")
        held, starts = np.unique(nearest[order], return_index=True)
        centres[held] = np.add.reduceat(rows[order], starts) / np.diff(np.append(starts, len(rows)))[:, None]
    return centres


def unit(vectors: pd.Series) -> np.ndarray:
    rows = matrix(vectors)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Lists:
    """Inverted lists and residual codes, fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, least_cosine: float):
        self.link = float(np.sqrt(2 - 2 * least_cosine))
        self.centres = k_means(sample, lists)
        self.apart = np.stack([np.linalg.norm(self.centres - centre, axis=1) for centre in self.centres])
        left = sample - self.centres[self.distances(sample).argmin(1)]
        self.stretches = [slice(at, at + STRETCH) for at in range(0, sample.shape[1], STRETCH)]
        self.codes = [k_means(left[:, part], CODES) for part in self.stretches]
        spectrum = np.linalg.eigvalsh(left.T @ left).clip(0)
        directions = spectrum.sum()**2 / max((spectrum**2).sum(), 1e-300)  # that the residuals really use
        self.reach = self.link / 2 * min(1.0, SPREAD / max(directions, 1.0)**0.5) + SLACK

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """Squared distances from the centres, less each row's own square."""
        return (self.centres**2).sum(1) - 2 * rows @ self.centres.T

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each row's list, its distance from the centre, its codes with what they leave out, and the lists it visits."""
        far = self.distances(rows)
        home = far.argmin(1)
        visits = far - far[np.arange(len(rows)), home][:, None] <= 2 * self.apart[home] * self.reach
        visits[np.arange(len(rows)), home] = False
        left = rows - self.centres[home]
        codes, lost = np.empty((len(rows), len(self.codes)), np.uint8), np.zeros(len(rows))
        for n, (part, words) in enumerate(zip(self.stretches, self.codes)):
            codes[:, n] = ((words**2).sum(1) - 2 * left[:, part] @ words.T).argmin(1)
            lost += ((left[:, part] - words[codes[:, n]])**2).sum(1)
        return home, np.linalg.norm(left, axis=1), codes, np.sqrt(lost), visits

    def code_distances(self, rows: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """How far rows are from what the codes of list ``at`` stand for, by one table for each stretch."""
        left, total = rows - self.centres[at], 0
        for n, (part, words) in enumerate(zip(self.stretches, self.codes)):
            tables = (left[:, part]**2).sum(1)[:, None] + (words**2).sum(1) - 2 * left[:, part] @ words.T
            total = total + tables[:, codes[:, n]]
        return np.sqrt(np.maximum(total, 0))


class Share:
    """The rows of a list that one task holds, and what visitors link them with."""

    def __init__(self, lists: Lists, at: int, rows: pd.DataFrame, least_cosine: float):
        self.lists, self.at, self.least_cosine = lists, at, least_cosine
        self.ids, self.many = rows["id"].to_numpy(), rows["many"].to_numpy()
        self.core, self.lost = rows["core"].to_numpy(bool), rows["lost"].to_numpy()
        self.rows = unit(rows["vector"])
        self.codes, self.visits = (np.stack([np.frombuffer(x, np.uint8) for x in rows[c]]) for c in ("codes", "visits"))
        self.links, self.root = np.zeros(len(rows), np.int64), np.arange(len(rows))

    def meet(self, visitors: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
        """(id, other links, a linked id) for each visitor with links, and for rows that it joins."""
        step = max(1, NUMBERS_AT_ONCE // (len(self.ids) * max(self.rows.shape[1], 1)))
        for start in range(0, len(visitors), step):
            some = visitors.iloc[start:start + step]
            rows, homes, ids = unit(some["vector"]), some["home"].to_numpy(), some["id"].to_numpy()
            near = self.lists.code_distances(rows, self.at, self.codes) <= self.lists.link + self.lost + 1e-6
            who, whom = np.nonzero(near)
            linked = (rows[who] * self.rows[whom]).sum(1) >= self.least_cosine
            who, whom = who[linked], whom[linked]
            # A pair that meets twice counts once: in the lower list, or where the smaller id of one list visits.
            from_home = homes[who]
            returned = self.visits[whom, from_home >> 3] >> (7 - (from_home & 7)) & 1 == 1
            once = np.where(from_home == self.at, self.core[whom] | (ids[who] < self.ids[whom]), ~returned | (self.at < from_home))
            who, whom = who[once], whom[once]
            for n, found in zip(*groups(who, whom)):
                weight = some["many"].iat[n]
                self.links[found] += weight
                roots = np.unique(self.root[found])
                if len(roots) > 1:
                    self.root[np.isin(self.root, roots)] = roots[0]
                    yield from ((self.ids[other], 0, self.ids[roots[0]]) for other in roots[1:])
                yield ids[n], self.many[found].sum(), self.ids[roots[0]]

    def totals(self) -> Iterator[tuple[int, int, int]]:
        for n in np.flatnonzero(self.links):
            yield self.ids[n], self.links[n], self.ids[n]


def groups(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The values of each key; keys ascend."""
    found, starts = np.unique(keys, return_index=True)
    return found, np.split(values, starts[1:]) if len(found) else []


PLACED = ("id long, label string, many long, vector array<double>, home int, core boolean, codes binary, lost double, "
          "visits binary, calls array<int>")


def link_classes(classes: DataFrame, least_cosine: float) -> DataFrame:
    """Links of different vectors of one length: (id, links, other), added up per id by the caller."""
    spark = classes.sparkSession
    many = classes.count()
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= int(min(1.0, FITTED / many) * (1 << 30))
    sample = classes.where(drawn).select("id", "vector").toPandas().sort_values("id")
    if sample.empty:
        sample = classes.limit(1).toPandas()
    lists = spark.sparkContext.broadcast(Lists(unit(sample["vector"]), int(np.clip(many // LIST_ROWS, 1, MOST_LISTS)), least_cosine))

    def place(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            home, far, codes, lost, visits = lists.value.place(unit(batch["vector"]))
            yield batch.assign(home=home, core=far <= lists.value.link / 2 - SLACK, codes=[c.tobytes() for c in codes], lost=lost,
                               visits=[v.tobytes() for v in np.packbits(visits, axis=1)], calls=[np.flatnonzero(v) for v in visits])

    placed = settled(classes.select("id", "label", "many", F.col("vector").cast("array<double>")).mapInPandas(place, PLACED))
    homes = placed.groupBy("label", "home").agg(
        F.count("*").alias("held"), F.sum(F.when(F.col("core"), F.col("many"))).alias("core_rows"),
        F.min(F.when(F.col("core"), F.col("id"))).alias("core_id"))
    shares = homes.select("label", F.col("home").alias("list"), (1 + F.floor(F.col("held") / HELD_ROWS)).cast("int").alias("shares"))
    held = placed.withColumns({"list": F.col("home"), "visitor": F.lit(False)}).drop("calls").join(shares, ["label", "list"])
    held = held.withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int")).drop("shares")
    # Those at the centre need no visit to their own list.
    calls = F.when(F.col("core"), F.col("calls")).otherwise(F.array_append("calls", F.col("home")))
    visitors = placed.withColumns({"list": F.explode(calls), "visitor": F.lit(True), "codes": F.lit(None).cast("binary"),
                                   "visits": F.lit(None).cast("binary")}).drop("calls").join(shares, ["label", "list"])
    visitors = visitors.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    place_of = ["label", "list", "share"]

    def search(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, share = None, None
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for key, rows in batch.groupby(place_of, sort=False):
                here = rows[~rows["visitor"]]
                if key != now:
                    found += share.totals() if share else ()
                    now, share, waiting = key, None, []
                if len(here):
                    waiting.append(here)
                if len(here) < len(rows):
                    if share is None and waiting:
                        share = Share(lists.value, key[1], pd.concat(waiting), least_cosine)
                    if share:
                        found += share.meet(rows[rows["visitor"]])
            yield pd.DataFrame(found, columns=["id", "links", "other"])
        if share:
            yield pd.DataFrame([*share.totals()], columns=["id", "links", "other"])

    met = held.unionByName(visitors).repartition(*place_of).sortWithinPartitions(*place_of, "visitor")
    across = met.mapInPandas(search, "id long, links long, other long")
    within = placed.where("core").join(homes, ["label", "home"]).select("id", F.col("core_rows") - F.col("many"), "core_id")
    return across.union(within)


def near_duplicates(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least_cosine``, and find what links connect.

    Reads ``vec_id``, ``vector`` and ``label`` only. Returns one row for each id: vec_id, n_links (other vectors linked directly),
    component_id (the smallest id that links reach, its own included) and kept (whether that is its own). Rows without id are left out;
    of several rows under one id the least by label and vector counts. Vectors that are null, zero or hold null or non-finite components,
    and those without a label, link with nothing. Vectors of different lengths never link.
    """
    rows = vectors.where(F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("string").alias("label"), "vector")).alias("r")).select("vec_id", "r.*")
    digest = F.when(F.col("label").isNotNull() & usable(F.col("vector")), F.md5(F.array_join(F.col("vector").cast("array<string>"), " ")))
    rows = settled(rows.withColumn("digest", digest))
    usable_rows = rows.where(F.col("digest").isNotNull())
    classes = settled(usable_rows.groupBy("label", "digest").agg(
        F.min(F.struct("vec_id", "vector")).alias("r"), F.count("*").alias("many")).select("label", "digest", F.col("r.vec_id").alias("id"), "r.vector", "many"))

    lengths = [r["n"] for r in classes.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    found = [link_classes(classes.where(F.size("vector") == n), least_cosine) for n in lengths]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = settled(reduce(DataFrame.union, found))
    roots = stars(links.select("id", "other")).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    facts = classes.join(counts, "id", "left").join(roots, "id", "left").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("many") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "label", "digest").join(facts, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all embeddings of the same label."""
    return near_duplicates(table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label").withColumnRenamed("embedding", "vector"))
