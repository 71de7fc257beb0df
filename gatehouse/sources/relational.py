"""Copy the stored layers to a relational database over JDBC, and read report results back.

Report users often query the layers from a SQL database. ``export_layers`` writes golden, the
row history and the rejected-file log to one table each with Spark's JDBC writer, one
connection per write partition; ``num_partitions`` caps how many connections the database
sees, since a cluster's tasks would otherwise open one each. ``read_back`` runs a query in the
database and returns its result as a DataFrame, split into ranges of ``partition_column``
when one is given so that a large result is read by several tasks.

The JDBC driver for the database must be on the cluster's class path; none ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.layers import RunStore

# Table names the layers are written to, by layer.
LAYER_TABLES = {
    "golden": "golden_temperature_readings",
    "history": "processed_temperature_readings",
    "rejections": "rejected_files_log",
}


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "overwrite",
                num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Write ``df`` to ``table``, with at most ``num_partitions`` connections at a time."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("numPartitions", str(num_partitions))
        .option("batchsize", str(batch_size))
        .options(**properties)
        .mode(mode)
        .save()
    )


def export_layers(store: RunStore, url: str, properties: dict[str, str], num_partitions: int = 8) -> None:
    """Replace the database copies of golden, history and the rejection log with the store's."""
    layers = {
        "golden": store.golden(),
        "history": store.history(),
        "rejections": store.rejection_log(),
    }
    for layer, df in layers.items():
        write_table(df, url, LAYER_TABLES[layer], properties, num_partitions=num_partitions)


def read_back(spark: SparkSession, url: str, query: str, properties: dict[str, str],
              partition_column: str | None = None, bounds: tuple[int, int] | None = None,
              num_partitions: int = 8) -> DataFrame:
    """The result of ``query`` run in the database; range-split on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).options(**properties)
    if partition_column is None:
        return reader.option("query", query).load()
    if bounds is None:
        raise ValueError("a partitioned read needs (lower, upper) bounds of the partition column")
    return (
        reader.option("dbtable", f"({query}) AS report")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1]))
        .option("numPartitions", str(num_partitions))
        .load()
    )
