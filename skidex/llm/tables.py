"""Reading input tables, storing intermediate results and numbering rows in a global order."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skidex.session import work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps read finished files, so losing an executor never recomputes (or renumbers) them.
    Nothing reads the write's shuffle files again, so Spark removes them at its end.
    """
    return _stored(df, work_dir(df.sparkSession, name))


@contextlib.contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that only the steps inside the ``with`` block read: its folder goes at the end."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    try:
        yield _stored(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _stored(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``rows`` (short) rows, else as it is."""
    return F.broadcast(df) if df.count() <= rows else df


def with_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add each row's 0-based place in the global order of the ``order`` columns.

    Rows are range-partitioned and sorted, numbered inside their partition and shifted by the
    sizes of the partitions before it.  Only one row per partition meets in a single task.
    """
    ordered = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
    numbered = stored(ordered.withColumn("_part", F.spark_partition_id())
                      .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), name)
    return (numbered.join(F.broadcast(part_offsets(numbered, F.count(F.lit(1)))), "_part")
            .withColumn(name, F.col("_row") + F.col("_before")).drop("_part", "_row", "_before"))


def part_offsets(df: DataFrame, total: Column) -> DataFrame:
    """(_part, _before): for each value of ``_part``, the sum of ``total`` over the lower ones.

    The result has one row per shuffle partition, which bounds it for a broadcast.
    """
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return (df.groupBy("_part").agg(total.alias("_total"))
            .select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before")))
