"""What several corpus operations need: stored intermediate rows and running sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.session import shared_root

# Java and Python regular expression for a word: anything between ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"

ROWS_PER_BUCKET = 1_000
TEXTS_AT_ONCE = 1_000


def table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def send_fewer_texts(documents: DataFrame) -> None:
    """Let Python workers get at most ``TEXTS_AT_ONCE`` rows at a time for the rest of the session, as whole
    texts are long."""
    conf, name = documents.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= TEXTS_AT_ONCE:
        conf.set(name, str(TEXTS_AT_ONCE))


def settled(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, so that no later step, retry or
    lost executor computes them again."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def running_sum(rows: DataFrame, group: str, bucket: str, order: list[Column], size: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows of the same group before this one.

    Rows are ordered by ``bucket``, then ``order``. Sums are first taken per bucket, so a group
    that holds most of the table is still added up by many tasks; the caller chooses buckets
    of bounded size. ``group`` and ``bucket`` must not be null.
    """
    before = f"{name}_of_buckets"
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(group, bucket).agg(F.sum(size).alias(before))
        .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    )
    within = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(offsets, [group, bucket])
        .withColumn(name, F.col(before) + F.coalesce(F.sum(size).over(within), F.lit(0)))
        .drop(before)
    )
