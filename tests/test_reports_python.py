"""Reports that compare parsed JSON values, checked against plain Python over the same tables."""

import json
import os

import pandas as pd
import pytest

from skidex import jobs
from tests.conftest import data_dir

TYPES = {"skiArea", "lift", "run", "spot"}


def _valid(doc_text):
    try:
        doc = json.loads(doc_text)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("properties"), dict) or "geometry" not in doc:
        return None
    p = doc["properties"]
    if not isinstance(p.get("id"), str) or not p["id"] or len(p["id"]) > 255 or p.get("type") not in TYPES:
        return None
    sources = p.get("sources") if isinstance(p.get("sources"), list) else []
    if any(isinstance(s, dict) and s.get("type") is not None and len(str(s["type"])) > 50 for s in sources):
        return None
    return doc


def _canon(v):
    return json.dumps(v, sort_keys=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_versions(spark, folder):
    lines = pd.read_parquet(os.path.join(data_dir(folder), "feature_lines.parquet"))
    groups = {}
    for row in lines.itertuples():
        doc = _valid(row.feature_json)
        if doc is not None:
            groups.setdefault(doc["properties"]["id"], []).append((row.file_name, _canon(doc)))
    expected = {k: (len(v), len({f for f, _ in v}), len({c for _, c in v})) for k, v in groups.items() if len(v) >= 2}
    got = {r.id: (r.n_lines, r.n_files, r.n_versions)
           for r in jobs.duplicate_feature_versions(spark, data_dir(folder)).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_change_report(spark, folder):
    d = data_dir(folder)
    lines = pd.read_parquet(os.path.join(d, "feature_lines.parquet"))
    files = pd.read_parquet(os.path.join(d, "feature_files.parquet"))
    catalog = pd.read_parquet(os.path.join(d, "catalog_features.parquet"))
    order = dict(zip(files.file_name, files.file_order))
    winners = {}
    for row in sorted(lines.itertuples(), key=lambda r: (order.get(r.file_name, -1), r.file_pos)):
        if row.file_name not in order:
            continue
        doc = _valid(row.feature_json)
        if doc is not None:
            winners[doc["properties"]["id"]] = doc
    old = {r.id: (json.loads(r.properties_json), json.loads(r.geometry_json)) for r in catalog.itertuples()}
    expected = {}
    for fid in set(old) | set(winners):
        if fid not in winners:
            change = "removed"
        elif fid not in old:
            change = "inserted"
        else:
            same = _canon(old[fid][0]) == _canon(winners[fid]["properties"]) and \
                _canon(old[fid][1]) == _canon(winners[fid]["geometry"])
            change = "unchanged" if same else "updated"
        old_name = old[fid][0].get("name") if fid in old else None
        new_name = winners[fid]["properties"].get("name") if fid in winners else None
        expected[fid] = (change, old_name if isinstance(old_name, str) else None,
                         new_name if isinstance(new_name, str) else None)
    got = {r.id: (r.change, r.old_name, r.new_name) for r in jobs.catalog_change_report(spark, d).collect()}
    assert got == expected
