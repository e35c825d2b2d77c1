import pytest

from skidex import jobs
from skidex.operators import features as FT
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    ("feature_validate", FT.FEATURE_VALIDATE_SQL),
    ("feature_scan", FT.FEATURE_SCAN_SQL),
    ("place_localities", FT.PLACE_LOCALITIES_SQL),
    ("searchable_text", FT.SEARCHABLE_TEXT_SQL),
    ("total_run_length", FT.TOTAL_RUN_LENGTH_SQL),
    ("feature_rank", FT.FEATURE_RANK_SQL),
    ("rank_normalize", FT.RANK_NORMALIZE_SQL),
    ("source_refs", FT.SOURCE_REFS_SQL),
    ("source_refs_distinct", FT.SOURCE_REFS_DISTINCT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_ingest_matches_reference(spark, folder, name, sql):
    assert_matches(getattr(jobs, name)(spark, data_dir(folder)), data_dir(folder), sql, digits=9)
