"""Connected components of a link table, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.shared import settled


def stars(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach: (node, root), roots themselves left out.

    ``links`` has two columns of one orderable type. Each round hangs every node's larger
    neighbours, then its smaller ones, on its least neighbour, until only stars are left. All
    work is joins and minima by node, so no component has to fit into one task.
    """
    a, b = links.columns
    links = settled(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .where("high != low").distinct())
    before = None
    while True:
        # Equal tables have equal counts and checksums; each round only moves links downwards.
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = mark
        ends = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        least = ends.groupBy("node").agg(F.min("other").alias("least"))
        hung = (
            ends.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        )
        lowest = hung.groupBy("high").agg(F.min("low").alias("lowest"))
        moved = hung.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = settled(moved.where("high != low").union(lowest).distinct())
