"""Compare each SQL-expressible job with its DuckDB query, named after the job in uppercase."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql
from tillbook import streaming
from tillbook.plans import analytics, audits, exchange, loading, maintenance, reports
from tillbook.plans.loading.sql import REJECTED_FIELDS


def _jobs_with_sql():
    for package in (
        loading,
        reports,
        audits,
        maintenance,
        exchange,
        analytics,
        streaming,
    ):
        statements = vars(import_module(f"{package.__name__}.sql"))
        for name in package.__all__:
            if name.upper() in statements:
                yield pytest.param(
                    getattr(package, name), statements[name.upper()], id=name
                )


@pytest.fixture(scope="module")
def started(request, spark):
    """Run the selected jobs in a thread pool, since a single job leaves most cores idle."""
    tests = [item for item in request.session.items if "started" in item.fixturenames]
    test_params = [test.callspec.params for test in tests]
    runs = [
        (params["job"], request.getfixturevalue(params["shop_dir"]))
        for params in test_params
    ]
    pool = ThreadPoolExecutor(4)
    yield {(job, shop_dir): pool.submit(job, spark, shop_dir) for job, shop_dir in runs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "statement"), list(_jobs_with_sql()))
def test_job_matches_reference_sql(started, shop_dir, job, statement):
    assert_matches_sql(started[job, shop_dir].result(), statement, shop_dir)


def test_rejected_records_preserve_raw_values_and_have_rejection_reason(
    spark, shop_dir
):
    rejects_df = loading.rejected_records(spark, shop_dir)
    assert_matches_sql(rejects_df.drop("rejection_reason"), REJECTED_FIELDS, shop_dir)
    assert rejects_df.filter("rejection_reason IS NULL").isEmpty()
