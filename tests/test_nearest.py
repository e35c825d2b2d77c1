"""Nearest ski areas against comparing all positions; the features are made up for the test."""

import json
import math

import numpy as np

from skidex import jobs
from skidex.operators import nearest
from tests.conftest import data_dir

KIND = "id string, type string, geometry_json string, properties_json string"


def flat(node):
    if isinstance(node, dict):
        return [p for key, value in node.items() if key != "bbox" for p in flat(value)]
    if isinstance(node, list) and len(node) >= 2 and all(isinstance(x, int | float) for x in node[:2]):
        return [node[:2]]
    return [p for part in node for p in flat(part)] if isinstance(node, list) else []


def plain(rows):
    """{id: (area_id, distance)} by comparing every position with every other."""
    areas = {r[0] for r in rows if r[1] == "skiArea"}
    known = []
    for one, kind, geometry, _ in rows:
        if kind == "skiArea":
            known += [(one, *np.radians(p)) for p in flat(json.loads(geometry or "null"))]
    known.sort(key=lambda r: r[0])
    ids, lon, lat = [r[0] for r in known], np.array([r[1] for r in known]), np.array([r[2] for r in known])
    found = {}
    for one, kind, geometry, properties in rows:
        parents = {a["properties"].get("id") for a in (json.loads(properties or "{}").get("skiAreas") or [])}
        if kind == "skiArea" or parents & areas:
            continue
        best = (None, None)
        for x, y in np.radians(flat(json.loads(geometry or "null")) or np.zeros((0, 2))):
            half = np.sin((lat - y) / 2) ** 2 + np.cos(lat) * np.cos(y) * np.sin((lon - x) / 2) ** 2
            far = np.round(2 * nearest.EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1))), 6)
            if len(far) and (best[0] is None or (far.min(), ids[far.argmin()]) < (best[1], best[0])):
                best = ids[far.argmin()], far.min()
        found[one] = best
    return found


def check(found, expected):
    assert {r["id"] for r in found} == expected.keys() and len(found) == len(expected)
    for row in found:
        area, far = expected[row["id"]]
        assert row["area_id"] == area, row
        assert far is None and row["distance_km"] is None or math.isclose(row["distance_km"], far, abs_tol=2e-6, rel_tol=1e-7)


def point(*p):
    return json.dumps({"type": "Point", "coordinates": p})


def test_borders_poles_and_ties(spark):
    rows = [
        ("b", "skiArea", point(179.9, 10), "{}"), ("c", "skiArea", point(-170, 10), "{}"), ("a", "skiArea", point(0, 89.9), "{}"),
        ("d", "skiArea", json.dumps({"type": "Polygon", "bbox": [0, 0, 50, 50], "coordinates": [[[20, 20, 5], [20, 21, 5], [21, 21, 5], [20, 20, 5]]]}), "{}"),
        ("e", "skiArea", point(20, 20), "{}"), ("f", "skiArea", "null", "{}"),
        ("over-the-line", "lift", point(-179.9, 10), None), ("over-the-pole", "run", point(180, 89.5), "{}"), ("far", "spot", point(-60, -80), "{}"),
        ("tie", "run", json.dumps({"type": "LineString", "coordinates": [[20, 19], [20.0, 19.5], [20, 19.5]]}), '{"skiAreas": null}'),
        ("nowhere", "run", "null", "{}"), ("no-coordinates", "run", '{"type":"LineString","coordinates":[]}', "{}"),
        ("unknown-parent", "run", point(20, 20), '{"skiAreas":[{"properties":{"id":"gone"}}]}'),
        ("has-parent", "run", point(20, 20), '{"skiAreas":[{"properties":{"id":"gone"}},{"properties":{"id":"b"}}]}'),
        ("nested", "spot", '{"type":"GeometryCollection","geometries":[{"type":"Point","coordinates":[0,0]},{"type":"Point","coordinates":[-171,11]}]}', "{}"),
    ]
    found = nearest.nearest_ski_area(spark.createDataFrame(rows, KIND)).collect()
    check(found, plain(rows))
    assert {r["id"]: r["area_id"] for r in found}["tie"] == "d"
    none = [r for r in rows if r[1] != "skiArea"]
    assert all(r["area_id"] is None for r in nearest.nearest_ski_area(spark.createDataFrame(none, KIND)).collect())


def test_random_positions_equal_comparing_all(spark):
    numbers = np.random.default_rng(3)
    rows = []
    for i in range(400):
        at = [numbers.uniform(-180, 180), math.degrees(math.asin(numbers.uniform(-1, 1)))] if i % 2 else [7, 46]
        line = (np.array(at) + numbers.normal(size=(numbers.integers(1, 6), 2)) * 0.05).clip([-180, -90], [180, 90]).tolist()
        rows.append((f"f{i}", "skiArea" if i % 5 == 0 else "run", json.dumps({"type": "LineString", "coordinates": line}), "{}"))
    check(nearest.nearest_ski_area(spark.createDataFrame(rows, KIND)).collect(), plain(rows))


def test_catalog_equals_comparing_all(spark):
    catalog = spark.read.parquet(data_dir("sf0.01") + "/catalog_features.parquet").select("id", "type", "geometry_json", "properties_json")
    check(jobs.nearest_ski_area(spark, data_dir("sf0.01")).collect(), plain([tuple(r) for r in catalog.collect()]))


def test_a_cube_is_one_number_near_its_positions(spark):
    places = [point(0, 0), point(180, 0), point(-179.99, 12.5), point(7.65, 46.01), point(0, 90), point(33, -90)]
    found = nearest.points(spark.createDataFrame([(str(i), p) for i, p in enumerate(places)], "id string, geometry_json string"))
    for shift in (0, 2, nearest.BITS - nearest.STEP):
        width = 2.0 ** (shift + 1 - nearest.BITS)
        numbered = found.select("x", "y", "z", nearest.cube(shift).alias("cube"))
        assert dict(numbered.dtypes)["cube"] == "bigint"
        for row in numbered.select("x", "y", "z", *nearest.centre("cube", width)).collect():
            assert all(abs(a - b) <= width / 2 + nearest.ROUNDING for a, b in zip(row[:3], row[3:]))
