"""Shapes of the physical plans that matter at scale."""

from skidex import jobs
from tests.conftest import data_dir


def _plan(df):
    df.limit(1).collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_search_plan(spark):
    plan = _plan(jobs.search_batch(spark, data_dir("sf0.001")))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    # the per-text top k is cut to k rows on the map side before the window's shuffle
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # the request log is read by the checkpointing job only, never again by the search plan
    assert "search_requests" not in plan


def test_lookup_plans_have_no_theta_joins(spark):
    for name in ("entity_resolve", "link_check", "feature_by_source"):
        plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.feature_exists(spark, data_dir("sf0.001")))
    catalog_scan = [line for line in plan.split("\n") if "catalog_features" in line and "FileScan" in line]
    assert catalog_scan and all("properties_json" not in line and "geometry_json" not in line
                                for line in catalog_scan)
    plan = _plan(jobs.feature_validate(spark, data_dir("sf0.001")))
    scan = [line for line in plan.split("\n") if "FileScan" in line]
    assert scan and all("file_name" not in line.split("ReadSchema")[-1] for line in scan)
