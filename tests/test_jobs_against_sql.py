"""Test that every job with a SQL definition returns the same result as its SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from salesmart import sql_definitions
from salesmart.cli import JOBS
from salesmart.session import run_concurrently
from tests.support.comparison import assert_matches_sql, assert_same_table

STATEMENTS = sql_definitions.load()

CASES = [
    *(
        ("spark", dataset, job)
        for dataset in ("sample", "awkward", "empty")
        for job in STATEMENTS
    ),
    *(("cluster_like", "awkward", job) for job in STATEMENTS),
]


def compare(session, data_dir, job):
    assert_matches_sql(
        JOBS[job](session, data_dir).toArrow(), STATEMENTS[job], data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    specs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_cases = [
        spec.params["case"] for spec in specs if spec and "case" in spec.params
    ]
    fixture = request.getfixturevalue
    pool = ThreadPoolExecutor(6)
    yield {
        (session, data, job): pool.submit(
            compare, fixture(session), fixture(f"{data}_dir"), job
        )
        for session, data, job in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_its_sql(comparisons, case):
    comparisons[case].result()


def test_every_sql_definition_has_a_job():
    assert set(STATEMENTS) <= set(JOBS)


@pytest.mark.parametrize(
    "job",
    sorted(
        set(JOBS) - set(STATEMENTS) - {"management_answers", "workbook_consolidation"}
    ),
)
def test_jobs_without_sql_return_no_rows_for_empty_input(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []


def test_jobs_without_sql_return_same_rows_on_large_data_code_paths(
    spark, cluster_like, data_root
):
    input_dir = str(data_root / "sf0.001")

    def compare_sessions(job):
        assert_same_table(
            *(JOBS[job](s, input_dir).toArrow() for s in (cluster_like, spark))
        )

    exact_jobs = (
        job for job in set(JOBS) - set(STATEMENTS) if not job.startswith("approx_")
    )
    run_concurrently(spark, (partial(compare_sessions, job) for job in exact_jobs))
