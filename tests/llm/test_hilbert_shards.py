"""The curve's shape, and shards that are even, complete and worth pruning by."""

import itertools

import pytest
from pyspark.sql import functions as F

from skidex.llm import hilbert_shards


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_once_in_single_steps(spark, dimensions, bits):
    names = [f"d{i}" for i in range(dimensions)]
    grid = spark.createDataFrame(list(itertools.product(range(2 ** bits), repeat=dimensions)), names)
    rows = grid.select(*names, hilbert_shards.curve_index([F.col(c) for c in names], bits).alias("at")).collect()
    path = sorted(rows, key=lambda r: r["at"])
    assert [r["at"] for r in path] == list(range(2 ** (bits * dimensions)))
    assert all(sum(abs(a[c] - b[c]) for c in names) == 1 for a, b in itertools.pairwise(path))


def test_shards_are_even_and_keep_every_row(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 5}", i * i % 101, "x") for i in range(200)] + [(3, "s3", 9, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, slot string")
    found = hilbert_shards.sharded(docs, ["source", "size"], shards=6).collect()
    assert sorted((r["doc_id"], r["size"]) for r in found) == sorted((r[0], r[2]) for r in rows)
    slots = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(6)}
    assert all(v == list(range(len(v))) for v in slots.values())
    sizes = [len(v) for v in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(map(tuple, hilbert_shards.sharded(docs, ["source", "size"], shards=6).collect())) == sorted(map(tuple, found))


def test_no_rows_and_few_rows(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, lang string")
    assert [tuple(r) for r in hilbert_shards.sharded(docs, ["lang"]).collect()] == [(1, None, 0, 0)]
    assert hilbert_shards.sharded(docs.limit(0), ["lang"]).count() == 0


def test_filters_on_any_dimension_skip_files(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), (F.xxhash64("id") % 1000).alias("a"), (F.xxhash64("id", F.lit(1)) % 1000).alias("b"))
    hilbert_shards.write_shards(docs, str(tmp_path / "shards"), ["a", "b"], shards=16)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert written.count() == 4000
    for column in ("a", "b"):
        spans = written.groupBy("shard").agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()
        # 16 shards form a grid of about four by four
        assert sum(r["low"] <= 100 <= r["high"] for r in spans) <= 8
