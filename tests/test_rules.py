"""Rules of the column functions on small rows built here (all names and ids are made up)."""

import json
import math

from pyspark.sql import Observation
from pyspark.sql import functions as F
from skidex.functions import scoring as S
from skidex.functions import text as T
from skidex.operators import features as FT


def _lines(spark, docs):
    rows = [(i, "f.geojson", i, d if isinstance(d, str) or d is None else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "line_id long, file_name string, file_pos long, feature_json string")


def _feature(props, geometry={"type": "Point", "coordinates": [1.0, 2.0]}):
    return {"type": "Feature", "properties": props, "geometry": geometry}


def _stats(*lengths_by_activity):
    return {"runs": {"byActivity": {f"a{i}": {"byDifficulty": {f"d{j}": ({"lengthInKm": x} if x is not None else {})
                                                               for j, x in enumerate(acts)}}
                                    for i, acts in enumerate(lengths_by_activity)}}}


def test_search_text_rules(spark):
    parent = {"type": "Feature", "properties": {"id": "p1", "name": "Alpha Area",
                                                "places": [{"localized": {"en": {"locality": "Town"}}}]}}
    nested = {"type": "Feature", "properties": {"name": "Upper", "skiAreas": [
        {"properties": {"name": "Deep", "skiAreas": [{"properties": {"name": "Deepest"}}]}}]}}
    docs = [
        _feature({"id": "a", "type": "lift", "name": "Town", "places": [
            {"localized": {"en": {"locality": "Town"}}}, {"localized": {"en": {"locality": None}}},
            {"localized": {}}, {}, {"localized": {"en": {"locality": "Vale"}}}], "skiAreas": [parent, parent]}),
        _feature({"id": "b", "type": "run", "name": "", "places": None, "skiAreas": None}),
        _feature({"id": "c", "type": "run", "skiAreas": [nested]}),
        _feature({"id": "d", "type": "run", "name": "town", "places": [{"localized": {"en": {"locality": "Town"}}}]}),
    ]
    lines = _lines(spark, docs)
    got = {r.line_id: r.searchable_text for r in FT.searchable_text(lines).collect()}
    assert got[0] == "Town Vale Alpha Area Town"
    assert got[1] == ""
    assert got[2] == "Upper Deep Deepest"
    assert got[3] == "town Town"
    deep = {r.line_id: (r.searchable_text, r.depth) for r in FT.nested_parent_text(lines).collect()}
    assert deep[2] == ("Upper Deep Deepest", 3) and deep[1] == ("", 0) and deep[0][1] == 1


def test_tokens_and_query_normalization(spark):
    df = spark.createDataFrame([("Velmora-Dorf",), ("Saint-Jean d'Arc 2-B",), ("",), ("ÉCOLE  école",)], "t string")
    got = [r[0] for r in df.select(T.tokenize(F.col("t"))).collect()]
    assert got[0] == ["dorf", "velmora", "velmora-dorf"]
    assert got[1] == ["2", "2-b", "arc", "b", "d", "jean", "saint", "saint-jean"]
    assert got[2] == []
    assert got[3] == ["école"]
    q = spark.createDataFrame([("  Grand\tVelmora  ",), ("\t",), (None,), ("Ab",), ("hot-ge",)], "t string")
    rows = q.select(T.normalize_query(F.col("t")).alias("q")).select(
        "q", T.words(F.col("q")).alias("terms"), T.query_path(F.col("q")).alias("path")).collect()
    assert (rows[0].q, rows[0].terms, rows[0].path) == ("grand\tvelmora", ["grand", "velmora"], "long")
    assert rows[1].path == "blank" and rows[2].path == "blank" and rows[2].q is None
    assert (rows[3].q, rows[3].path) == ("ab", "short")
    assert rows[4].terms == ["hot-ge"]


def test_name_score_wildcards(spark):
    df = spark.createDataFrame([("old gear", "old gear"), ("old gear", "old"), ("cold gear", "old"),
                                ("rod", "old"), (None, "old"), ("50% off", "50%"), ("a\\b", "a\\b"),
                                ("axb", "a_b"), ("axxb", "a_b")], "n string, q string")
    got = [r[0] for r in df.select(S.name_score(F.col("n"), F.col("q"))).collect()]
    assert got == [3, 2, 1, 0, 0, 2, 3, 2, 0]


def test_validation_reasons(spark):
    long_id = "x" * 256
    # made up for the test: null, empty, truncated and non-object elements next to valid ones
    docs = [
        None, "", '{"type":"Feature","properties":{"id":"tr', "[1, 2]",
        _feature({"id": "ok", "type": "lift", "name": "Good"}),
        {"type": "Feature", "properties": {"id": "g", "type": "run"}},
        {"type": "Feature", "properties": {"id": "n", "type": "run"}, "geometry": None},
        _feature({"id": 17, "type": "Lift"}),
        _feature({"id": long_id, "type": "spot", "sources": [{"type": "t" * 51, "id": 1}]}),
        {"type": "Feature", "properties": None, "geometry": {}},
        _feature({"id": "", "type": None}),
    ]
    got = {r.line_id: r.reasons for r in FT.feature_validate(_lines(spark, docs)).collect()}
    assert got == {
        0: ["unparseable"], 1: ["unparseable"], 2: ["unparseable"], 3: ["unparseable"],
        5: ["no_geometry"],
        7: ["bad_type", "no_id"],
        8: ["id_too_long", "source_type_too_long"],
        9: ["bad_type", "no_id", "no_properties"],
        10: ["bad_type", "no_id"],
    }


def test_source_links_as_text(spark):
    doc = _feature({"id": "s", "type": "skiArea", "sources": [
        {"type": "trailatlas.org", "id": 900417}, {"type": "openstreetmap", "id": "way/1"},
        {"type": "openstreetmap", "id": "way/1"}, {"type": None, "id": "x"}, {"type": "osm", "id": None},
        {"type": "big", "id": 12345678901234567890}]})
    rows = FT.source_refs(_lines(spark, [doc])).collect()
    assert sorted((r.source_type, r.source_id) for r in rows) == [
        ("big", "12345678901234567890"), ("openstreetmap", "way/1"), ("openstreetmap", "way/1"),
        ("trailatlas.org", "900417")]
    assert FT.source_refs_distinct(_lines(spark, [doc])).count() == 3


def test_projected_payloads_and_scan_counts(spark):
    area = {"id": "a", "type": "skiArea", "name": None, "elevation": 12.5, "sources": [{"type": "x", "id": 7}]}
    lines = _lines(spark, [_feature(area), _feature({"id": "b", "type": "lift"}, None), _feature({"type": "lift"}), "{cut", None, "[1]"])
    got = {r["line_id"]: r for r in FT.feature_project(lines, "import-1").collect()}
    assert {i: (r["id"], r["type"], r["import_id"]) for i, r in got.items()} == {0: ("a", "skiArea", "import-1"), 1: ("b", "lift", "import-1")}
    assert json.loads(got[0]["properties_json"]) == area
    assert json.loads(got[0]["geometry_json"]) == {"type": "Point", "coordinates": [1, 2]} and json.loads(got[1]["geometry_json"]) is None
    skipped = Observation()
    assert FT.feature_scan(lines, skipped).count() == 3 and skipped.get == {"n": 3}
