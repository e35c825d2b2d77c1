"""Whole-feature answers, comparisons of catalog generations and imports from files."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from skidex import jobs
from skidex.functions import json as J
from skidex.plans import migration as M
from skidex.sources import tables as TB
from tests.conftest import data_dir
T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def _collection(folder, name, *features):
    path = f"{folder}/{name}"
    with open(path, "w") as out:
        json.dump({"type": "FeatureCollection", "features": [
            {"type": "Feature", "geometry": None,
             "properties": {"id": i, "type": "lift", "name": n, "sources": [{"type": "openstreetmap", "id": s}]}}
            for i, n, s in features]}, out)
    return path


def test_migration_is_written_and_repeatable(spark):
    root = tempfile.mkdtemp(prefix="migrated-")
    once = M.migrate_store(TB.catalog_features(spark, data_dir("odd")), TB.catalog_links(spark, data_dir("odd")), root)
    twice = M.migrate_store(*once, root)
    for a, b in zip(once, twice):
        assert a.exceptAll(b.select(*a.columns)).count() == b.exceptAll(a.select(*b.columns)).count() == 0


def test_suggested_prefixes(spark):
    folder = data_dir("sf0.01")
    rows = jobs.search_suggest_prefixes(spark, folder).collect()
    short = jobs.query_normalize(spark, folder).where("path = 'short'").count()
    assert sum(r.n_requests for r in rows) == short
    days = {}
    for r in sorted(rows, key=lambda r: (r.day, r.position)):
        days.setdefault(r.day, []).append(r)
    for asked in days.values():
        assert [r.position for r in asked] == list(range(1, len(asked) + 1))
        assert [(-r.n_requests, r.q) for r in asked] == sorted((-r.n_requests, r.q) for r in asked)
        assert asked[-1].cumulative_share == 1
    cached = {}
    for r in jobs.short_prefix_cache(spark, folder).orderBy("position").collect():
        cached.setdefault(r.prefix, []).append(r.id)
    assert all(r.feature_ids == cached.get(r.q, []) for r in rows)


def test_json_is_compared_by_value(spark):
    texts = ['[1e2, 1e-4, 1E10, -2.0e8, 0.0, 1e300, "a 5.0 \\" 1.0E7", 1.5]',
             '[100, 0.0001, 10000000000, -200000000, 0, 1.0e300, "a 5.0 \\" 1.0E7", 1.50]', '["100.0"]', '[100.0]', '["100"]']
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", J.value_text(F.parse_json("t")).alias("v"))
    got = [r.v for r in rows.orderBy("i").collect()]
    assert got[0] == got[1] and len(set(got)) == 4
