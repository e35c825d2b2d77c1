import pytest

from skidex import jobs
from skidex.operators import search as Q
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    ("query_normalize", Q.QUERY_NORMALIZE_SQL),
    ("prefix_match", Q.PREFIX_MATCH_SQL),
    ("substring_match", Q.SUBSTRING_MATCH_SQL),
    ("fallback_only", Q.FALLBACK_ONLY_SQL),
    ("tier_union", Q.TIER_UNION_SQL),
    ("name_score", Q.NAME_SCORE_SQL),
    ("relevance_score", Q.RELEVANCE_SCORE_SQL),
    ("search_top_k", Q.SEARCH_TOP_K_SQL),
    ("search_batch", Q.SEARCH_BATCH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_search_matches_reference(spark, folder, name, sql):
    assert_matches(getattr(jobs, name)(spark, data_dir(folder)), data_dir(folder), sql)
