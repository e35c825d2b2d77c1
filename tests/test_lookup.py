import pytest

from skidex import jobs
from skidex.operators import lookup as L
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    ("entity_type_map", L.ENTITY_TYPE_MAP_SQL),
    ("feature_exists", L.FEATURE_EXISTS_SQL),
    ("feature_get", L.FEATURE_GET_SQL),
    ("feature_by_source", L.FEATURE_BY_SOURCE_SQL),
    ("entity_resolve", L.ENTITY_RESOLVE_SQL),
    ("link_check", L.LINK_CHECK_SQL),
    ("lookup_outcome_summary", L.LOOKUP_OUTCOME_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_lookup_matches_reference(spark, folder, name, sql):
    assert_matches(getattr(jobs, name)(spark, data_dir(folder)), data_dir(folder), sql)


def test_namespace_rules(spark):
    rows = [(1, "features", "catalog", "a", None), (2, "features", None, "a", None),
            (3, "features", "Catalog", "a", None), (4, "features", "trailatlas_org", "17", None),
            (5, "features", "openstreetmap", "way/1", None), (6, "features", "", "a", None),
            (7, "features", "trailatlas_org", " 17", None), (8, "features", "trailatlas_org", "99", None)]
    requests = spark.createDataFrame(rows, "request_id long, route string, entity_type string, entity_id string, "
                                           "asked_at timestamp")
    catalog = spark.createDataFrame([("a", "lift"), ("b", "run"), ("c", "spot")], "id string, type string")
    links = spark.createDataFrame([("c", "trailatlas.org", "17"), ("b", "trailatlas.org", "17"),
                                   ("gone", "trailatlas.org", "99"), ("a", "openstreetmap", "way/1")],
                                  "feature_id string, source_type string, source_id string")
    out = {r.request_id: (r.status, r.feature_id) for r in L.entity_resolve(requests, catalog, links).collect()}
    assert out == {1: ("found", "a"), 2: ("found", "a"), 3: ("unknown_type", None), 4: ("found", "b"),
                   5: ("found", "a"), 6: ("unknown_type", None), 7: ("not_found", None), 8: ("not_found", None)}
