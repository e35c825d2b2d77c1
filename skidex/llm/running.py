"""Running totals inside groups of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skidex.llm.tables import stored


def with_running(rows: DataFrame, group: str, order: list[str], place: str, sums: tuple[str, ...] = (), xors: tuple[str, ...] = ()) -> DataFrame:
    """Add each row's place (from 1) in its ``group``, and turn the named long columns into running totals.

    ``sums`` add up and ``xors`` are combined by exclusive or, this row included.  ``group`` is a long
    column without nulls.  Rows are range-partitioned, so a group may fill many tasks; the totals of
    the tasks before are carried over by a table of at most one row a partition.
    """
    totals = [place, *sums, *xors]
    ordered = (rows.withColumn(place, F.lit(1).cast("long")).repartitionByRange(group, *order)
               .sortWithinPartitions(group, *order).withColumn("_part", F.spark_partition_id()).withColumn("_edge", F.lit(False)))
    names = ordered.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried, held = None, dict.fromkeys(totals, 0), None
        for batch in (b for b in batches if b.num_rows):
            columns = dict(zip(names, batch.columns))
            groups = columns[group].to_numpy()
            begins = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
            own = np.repeat(np.arange(len(begins)), np.diff(np.r_[begins, len(groups)]))
            for name in totals:
                join = np.bitwise_xor if name in xors else np.add
                values = columns[name].to_numpy()
                running = join.accumulate(values)
                before = np.r_[0, running][begins]
                if groups[0] == last:  # what the group had before counts as if it stood here
                    before[0] = before[0] ^ carried[name] if name in xors else before[0] - carried[name]
                running = running ^ before[own] if name in xors else running - before[own]
                columns[name], carried[name] = pa.array(running, pa.int64()), running[-1]
            edge = np.zeros(len(groups), dtype=bool)
            edge[0] = held is None
            last = groups[-1]
            if held:
                yield pa.RecordBatch.from_pydict(held)
            held = columns | {"_edge": pa.array(edge)}
        if held:
            edge = held["_edge"].to_numpy(zero_copy_only=False).copy()
            edge[-1] = True
            yield pa.RecordBatch.from_pydict(held | {"_edge": pa.array(edge)})

    found = stored(ordered.mapInArrow(run, ordered.schema), "running")
    carry = _carry(found.where("_edge").select("_part", group, *totals).orderBy("_part", group, place).collect(), len(totals), len(xors))
    kind = T.StructType([T.StructField(f"_{name}", T.LongType()) for name in ("before_part", "before_group", *totals)])
    joined = found.join(F.broadcast(rows.sparkSession.createDataFrame(carry, kind)),
                        (F.col("_part") == F.col("_before_part")) & (F.col(group) == F.col("_before_group")), "left")
    more = {name: F.coalesce(f"_{name}", F.lit(0)) for name in totals}
    return joined.select(*[F.col(name).bitwiseXOR(more[name]).alias(name) if name in xors else
                           (F.col(name) + more[name]).alias(name) if name in totals else F.col(name)
                           for name in names if name not in ("_part", "_edge")])


def _carry(edges: list[tuple], count: int, xors: int) -> list[tuple]:
    """(partition, group, totals) of the groups that go on from earlier partitions.

    ``edges`` has the first and last row of each partition, in order.
    """
    found, last, totals = [], None, [0] * count
    for i, (part, group, *own) in enumerate(edges):
        first = i == 0 or edges[i - 1][0] != part
        if first and group == last:
            found.append((part, group, *totals))
        if i + 1 < len(edges) and edges[i + 1][0] == part:
            continue
        begun = found and found[-1][:2] == (part, group)
        before = found[-1][2:] if begun else [0] * count
        totals = [a ^ b if k >= count - xors else a + b for k, (a, b) in enumerate(zip(before, own))]
        last = group
    return found
