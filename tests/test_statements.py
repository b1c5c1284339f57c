"""Check that every job with a reference SQL file returns exactly the same result as that SQL."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from chartspark.jobs import JOBS
from chartspark.statements import load_statement
from tests.support.compare import assert_matches_sql, get_executed_plan, run_sql
from tests.support.tables import LARGE_SCALE_CONF, settings

JOBS_WITH_SQL = [
    job
    for job in JOBS
    if Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql").exists()
]


def check(job, spark, source: str) -> None:
    sql = load_statement(job.__name__)
    assert (
        run_sql(sql, source).num_rows > 0
    ), "this hospital should give the job something to find"
    result_df = job(spark, source)
    assert_matches_sql(result_df, sql, source)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result_df)
    )


@pytest.fixture(scope="module")
def running_checks(request, spark, samples, odd):
    """Yield futures for the selected cases, run concurrently as small jobs leave most cores idle."""
    large_scale_spark = spark.newSession()
    inputs = {
        "sample": (spark, str(samples / "sf0.01")),
        "odd-as-if-huge": (large_scale_spark, odd),
    }
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with settings(large_scale_spark, LARGE_SCALE_CONF), ThreadPoolExecutor(4) as pool:
        yield {
            (c["job"], c["hospital"]): pool.submit(
                check, c["job"], *inputs[c["hospital"]]
            )
            for c in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("hospital", ["sample", "odd-as-if-huge"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(running_checks, job, hospital):
    running_checks[job, hospital].result()
