"""Check every job that has reference SQL against it, on edge-case, typical and empty tables."""

from __future__ import annotations

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from airgrade.cli import find_jobs
from tests.support import assert_matches_sql, get_reference_sql

JOBS_WITH_REFERENCE_SQL = [
    job for job in find_jobs().values() if get_reference_sql(job)
]

UNSCALABLE_NODE = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
UNPARTITIONED_WINDOW = r"windowspecdefinition\((\S+ (ASC|DESC) |specifiedwindowframe)"


def compare(spark, job, data_dir):
    result_df = job(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(f"{UNSCALABLE_NODE}|{UNPARTITIONED_WINDOW}", plan)
    assert_matches_sql(result_df, data_dir, get_reference_sql(job))


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since each job uses one core on tables this small."""
    selected_items = request.session.items
    cases = [
        item.callspec.params for item in selected_items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(os.cpu_count())
    yield {
        (case["job"], case["folder"]): pool.submit(
            compare, spark, case["job"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(comparisons, job, folder):
    comparisons[job, folder].result()
