"""Shards cut from documents that are ordered along a Hilbert curve over several metadata columns.

Neighbours on the curve are neighbours in every dimension, so a shard covers a small box of the
metadata space.  A filter on any of the columns then skips most files by their minimum and maximum,
where a plain sort would serve only its first column.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skidex.llm.tables import load, part_offsets, small, stored, with_positions


def levels(docs: DataFrame, column: str, bits: int) -> DataFrame:
    """(value, level) of each distinct value of ``column``; 2 ** ``bits`` levels hold about equally many rows.

    Only value counts are sorted, so a value of very many rows is one row here.  Null comes first.
    """
    counts = docs.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.repartitionByRange("value").withColumn("_part", F.spark_partition_id()), "shard-values")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("_part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = counts.agg(F.sum("n")).first()[0] or 1
    return (counts.withColumn("before", before).join(F.broadcast(part_offsets(counts, F.sum("n"))), "_part")
            .select("value", F.floor((F.col("before") + F.col("_before")) * 2 ** bits / total).cast("long").alias("level")))


@functools.cache
def curve_steps(dimensions: int) -> list[int]:
    """The curve as an automaton: entry ``state << dimensions | corner`` holds ``next state << dimensions | place``.

    A state is a rotation of the curve's basic pattern and the corner where it starts.  A corner has
    one bit for each dimension, and its place tells when the pattern visits it.
    """
    n, mask = dimensions, (1 << dimensions) - 1

    def rotated(x: int, by: int) -> int:
        by %= n
        return (x << by | x >> (n - by)) & mask

    visits = [place ^ place >> 1 for place in range(mask + 1)]
    steps = []
    for turn in range(n):
        for start in range(mask + 1):
            for corner in range(mask + 1):
                place = visits.index(rotated(corner ^ start, n - (turn + 1) % n))
                first = visits[(place - 1) // 2 * 2] if place else 0
                odd = place if place % 2 else max(place - 1, 0)
                along = (~odd & odd + 1).bit_length() - 1
                state = (turn + along + 1) % n << n | start ^ rotated(first, turn + 1)
                steps.append(state << n | place)
    return steps


def curve_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a grid cell, given as one number of ``bits`` bits for each dimension."""
    n = len(cells)
    steps = F.array(*[F.lit(step) for step in curve_steps(n)])

    def down(found: Column, bit: Column) -> Column:
        corner = functools.reduce(Column.bitwiseOR, [F.call_function("shiftright", cell, bit).bitwiseAND(1) * (1 << i)
                                                     for i, cell in enumerate(cells)])
        step = F.get(steps, (found["state"] * (1 << n) + corner).cast("int"))
        return F.struct((found["index"] * (1 << n) + step.bitwiseAND((1 << n) - 1)).alias("index"),
                        F.shiftright(step, n).alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*[F.lit(bit) for bit in reversed(range(bits))]), start, down)["index"]


def sharded(docs: DataFrame, dimensions: list[str], shards: int = 16, bits: int = 5, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard.

    Rows are ordered by their cell on the curve, inside a cell by the dimensions and ``key``, and cut
    into runs whose row counts differ by one at most.  Nulls are values of their own.  Repeated rows
    each keep a slot.  Columns of ``docs`` named shard or slot are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in own]).alias("_doc"))
    for i, column in enumerate(dimensions):
        rows = rows.withColumn(f"_d{i}", F.col(f"_doc.`{column}`"))
    names = [f"_d{i}" for i in range(len(dimensions))]
    for i, name in enumerate(names):
        found = small(levels(rows, name, bits).select(F.col("value").alias(f"_v{i}"), F.col("level").alias(f"_l{i}")))
        rows = rows.join(found, F.col(name).eqNullSafe(F.col(f"_v{i}"))).drop(f"_v{i}")
    rows = rows.select("_doc", *names, F.col(f"_doc.`{key}`").alias("_key"),
                       curve_index([F.col(f"_l{i}") for i in range(len(names))], bits).alias("_index"))
    placed = with_positions(rows, ["_index", *names, "_key"], "_place")
    total = max(placed.count(), 1)
    shard = F.expr(f"cast(_place * {shards} div {total} as int)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first)
            .select(*[F.col(f"_doc.`{c}`").alias(c) for c in own], "shard", "slot"))


def write_shards(docs: DataFrame, path: str, dimensions: list[str], shards: int = 16, rows_per_file: int = 1_000_000) -> None:
    """Write ``docs`` as Parquet to the new folder ``path``, one subfolder a shard, rows in slot order.

    Every task holds a run of the curve, so each file covers a small box of the dimensions.
    """
    (sharded(docs, dimensions, shards).sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document on the curve over language, source and text size."""
    docs = load(spark, folder, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select("doc_id", "lang", "source", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharded(sized, ["lang", "source", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
