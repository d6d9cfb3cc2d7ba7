"""Physical plans: pruned scans, pushed filters, JVM-side expressions, no cross joins."""

import os

import pytest

from shelfsense.plans import jobs
from shelfsense.plans.reference_sql import reference_queries

# jobs that plan lazily (the others fit models or write tables while planning)
LAZY = sorted(set(reference_queries()) - {"ingest_pairs", "ingest_attributes", "ingest_held_out_grades",
                                         "stratified_folds"})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", LAZY)
def test_exact_jobs_stay_in_the_jvm(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_brand_lookup_prunes_and_pushes_down(spark, small):
    plan = _plan(jobs.brand_lookup(spark, small))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<product_uid:bigint,name:string,value:string>" in scan
    assert "EqualTo(name,MFG Brand Name)" in scan


def test_feature_jobs_read_only_needed_columns(spark, small):
    plan = _plan(jobs.concat_colors(spark, small))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("attr_seq" not in s for s in scans)
    assert any("In(name" in s for s in scans)
