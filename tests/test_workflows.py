"""End-to-end behaviour on small made-up catalogs: imports, streams, sketches, groups, files."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from skidex import jobs
from skidex.operators import graph as GR
from skidex.operators import sketches as K
from skidex.sources import tables as TB
from skidex.streaming import imports as SI
from tests.conftest import data_dir

CATALOG_SCHEMA = ("id string, type string, searchable_text string, tokens array<string>, geometry_json string, "
                  "properties_json string, rank double, import_id string, created_at timestamp, updated_at timestamp")
LINK_SCHEMA = "feature_id string, source_type string, source_id string"
T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 2, 1)


def feature(fid, name, ftype="lift", sources=()):
    return json.dumps({"type": "Feature", "geometry": {"type": "Point", "coordinates": [1, 2]},
                       "properties": {"id": fid, "type": ftype, "name": name,
                                      "sources": [{"type": t, "id": i} for t, i in sources]}})


def lines_and_files(spark, files, import_id, start_id=0):
    rows, manifest = [], []
    line_id = start_id
    for order, (name, docs, arrived) in enumerate(files):
        manifest.append((name, import_id, order, None, arrived))
        for pos, doc in enumerate(docs):
            rows.append((line_id, name, pos, doc))
            line_id += 1
    lines = spark.createDataFrame(rows, "line_id long, file_name string, file_pos long, feature_json string")
    mf = spark.createDataFrame(manifest, "file_name string, import_id string, file_order long, "
                                         "exported_at timestamp, arrived_at timestamp")
    return lines, mf


def test_stream_import_restarts_and_replays(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    drop, state = f"{root}/drop", f"{root}/state"
    base = spark.createDataFrame([("old", "lift", "Old", ["old"], "{}", json.dumps({"id": "old", "name": "Old"}), 0.0,
                                   "imp-0", T1, T1)], CATALOG_SCHEMA)
    base_links = spark.createDataFrame([("old", "openstreetmap", "way/9"), ("a", "openstreetmap", "way/0")], LINK_SCHEMA)
    # made-up arrivals; "not json" is a deliberately corrupted element
    arrivals = [("f1", [feature("a", "A1", sources=[("openstreetmap", "way/1")]), feature("b", "B1")], T1),
                ("f2", [feature("a", "A2"), "not json"], T1 + dt.timedelta(hours=1)),
                ("f3", [feature("b", "B3", sources=[("trailatlas.org", 3)])], T1 + dt.timedelta(hours=2))]
    for i, (name, docs, arrived) in enumerate(arrivals):
        rows = [(i * 10 + p, name, p, d, arrived) for p, d in enumerate(docs)]
        spark.createDataFrame(rows, SI.DROP_SCHEMA).coalesce(1).write.mode("append").parquet(drop)
        if i in (1, 2):
            SI.start(spark, drop, state, "stream-1", T2, fold_every=2).awaitTermination()
    assert os.path.exists(f"{state}/folded")
    features, links = SI.read_state(spark, state, base, base_links)
    rows = {r.id: r for r in features.collect()}
    assert rows["a"].name == "A2" and rows["b"].name == "B3" and rows["old"].name == "Old"
    assert rows["old"].import_id == "imp-0" and rows["a"].import_id == "stream-1"
    assert sorted(tuple(r) for r in links.collect()) == [("b", "trailatlas.org", "3"), ("old", "openstreetmap", "way/9")]
    batch = spark.read.parquet(drop).where(F.col("file_name") == "f3")
    SI.apply_batch(batch, 2, state, "stream-1", T2)  # replaying the last batch changes nothing
    again = {r.id: r.name for r in SI.read_state(spark, state, base, base_links)[0].collect()}
    assert again == {k: v.name for k, v in rows.items()}


def test_stream_import_ignores_how_files_were_grouped(spark):
    # made-up arrivals: the file that arrived first is applied in the later batch
    newer = [(1, "f2", 0, feature("a", "newer", sources=[("openstreetmap", "way/2")]), T2)]
    older = [(2, "f1", 0, feature("a", "older", sources=[("openstreetmap", "way/1")]), T1)]
    base, links = spark.createDataFrame([], CATALOG_SCHEMA), spark.createDataFrame([], LINK_SCHEMA)
    for batches in ([newer, older], [older, newer], [older + newer]):
        state = tempfile.mkdtemp(prefix="stream-")
        for number, rows in enumerate(batches):
            SI.apply_batch(spark.createDataFrame(rows, SI.DROP_SCHEMA), number, state, "stream-1", T2)
        features, found = SI.read_state(spark, state, base, links)
        assert [r["name"] for r in features.collect()] == ["newer"]
        assert [r["source_id"] for r in found.collect()] == ["way/2"]


def test_folding_the_stream_log_changes_no_state(spark):
    # made-up arrivals: "a" is written by every batch, the last file brings an older version of "b"
    base = spark.createDataFrame([("old", "lift", "Old", ["old"], "{}", json.dumps({"id": "old", "name": "Old"}), 0.0,
                                   "imp-0", T1, T1)], CATALOG_SCHEMA)
    base_links = spark.createDataFrame([("old", "openstreetmap", "way/9"), ("a", "openstreetmap", "way/0")], LINK_SCHEMA)
    batches = [[(n, f"f{n}", 0, feature("a", f"A{n}", sources=[("openstreetmap", f"way/{n}")]), T1 + dt.timedelta(hours=n))] for n in range(5)]
    batches[1].append((11, "f1", 1, feature("b", "B", sources=[("trailatlas.org", 7)]), T2))
    batches[4].append((14, "f4", 1, feature("b", "older B", sources=[("trailatlas.org", 6)]), T1))
    plain, folded = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")

    def state(root):
        features, links = SI.read_state(spark, root, base, base_links)
        return sorted(map(str, features.collect())), sorted(map(tuple, links.collect()))

    assert SI.fold(spark, folded) is None
    for n, rows in enumerate(batches):
        for root in (plain, folded):
            SI.apply_batch(spark.createDataFrame(rows, SI.DROP_SCHEMA), n, root, "stream-1", T2 + dt.timedelta(hours=n))
        if n in (2, 4):
            assert SI.fold(spark, folded) == n - 1 and SI.fold(spark, folded) is None
            assert state(folded) == state(plain)
    assert state(folded)[1] == [("a", "openstreetmap", "way/4"), ("b", "trailatlas.org", "7"), ("old", "openstreetmap", "way/9")]
    # a replay of the newest batch changes nothing, and batches that were folded are no longer read
    SI.apply_batch(spark.createDataFrame(batches[4], SI.DROP_SCHEMA), 4, folded, "stream-1", T2 + dt.timedelta(hours=4))
    assert state(folded) == state(plain)
    read = SI.read_state(spark, folded, base, base_links)[0].inputFiles()
    assert {n for n in range(5) if any(f"/log/batch_id={n}/" in name for name in read)} == {4}


def test_an_unreadable_stream_log_is_an_error(spark):
    state = tempfile.mkdtemp(prefix="stream-")
    base, links = spark.createDataFrame([], CATALOG_SCHEMA), spark.createDataFrame([], LINK_SCHEMA)
    assert SI.read_state(spark, state, base, links)[0].count() == 0
    os.makedirs(f"{state}/log/batch_id=0")
    # a deliberately corrupted file
    with open(f"{state}/log/batch_id=0/part-0.parquet", "w") as fh:
        fh.write("no parquet")
    with pytest.raises(Exception):
        SI.read_state(spark, state, base, links)[0].collect()


def test_frequent_texts_and_tokens(spark):
    texts = ["Hot"] * 5 + ["hot "] * 5 + ["warm"] * 2 + [f"c{i}" for i in range(88)] + ["", None]
    requests = spark.createDataFrame([*enumerate(texts), (0, "Hot")], "request_id long, query_text string")
    assert {(r["q"], r["est_count"]) for r in K.approx_heavy_queries(requests, 0.015).collect()} == {("hot", 10), ("warm", 2)}
    postings = spark.createDataFrame([("ski", "a"), ("ski", "b"), ("alp", "a")], "token string, feature_id string")
    assert [tuple(r) for r in K.approx_token_frequency(postings, 2, 0.5).collect()] == [("ski", 2)]


def test_connected_groups_match_union_find(spark):
    rng = random.Random(3)
    links = [(f"f{rng.randint(0, 60):02d}", "osm", f"k{rng.randint(0, 40)}") for _ in range(90)]
    df = spark.createDataFrame(links, LINK_SCHEMA)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for f, _, k in links:
        by_key.setdefault(k, []).append(f)
        find(f)
    for fs in by_key.values():
        for other in fs[1:]:
            ra, rb = find(fs[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for f in parent:
        groups.setdefault(find(f), []).append(f)
    expected = {(f, min(g), len(g)) for g in groups.values() if len(g) >= 2 for f in g}
    got = {(r.feature_id, r.cluster_id, r.cluster_size) for r in GR.source_id_clusters(df).collect()}
    assert got == expected


def test_connected_groups_on_a_long_chain(spark):
    # feature i shares key k<i> with feature i+1: one group of 64 features, diameter 63
    links = [(f"f{i:03d}", "osm", f"k{i}") for i in range(64)] + [(f"f{i + 1:03d}", "osm", f"k{i}") for i in range(63)]
    rounds = []
    groups = {r.feature_id: r.label for r in
              GR.connected_groups(spark.createDataFrame(links, LINK_SCHEMA), rounds=rounds).collect()}
    assert set(groups.values()) == {"f000"} and len(groups) == 64
    assert rounds[0] <= 12


def test_search_index_follows_the_catalog(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    catalog = TB.load(spark, data_dir("sf0.001"), "catalog_features")
    catalog.write.parquet(f"{folder}/catalog_features.parquet")
    before = jobs.search_index(spark, folder)
    assert jobs.search_index(spark, folder) is before
    catalog.limit(1).write.mode("append").parquet(f"{folder}/catalog_features.parquet")
    assert jobs.search_index(spark, folder) is not before
