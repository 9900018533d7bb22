"""Tests for the stored model: result parity without raw sheets, partition pruning and updates."""

from __future__ import annotations

import re
from functools import partial

import pytest

from salesmart import Slicers, plans, sql_definitions, strict_model
from salesmart.cli import JOBS
from salesmart.plans.modelling.stored import publish_model
from salesmart.session import run_concurrently
from salesmart.sources import folders
from salesmart.sources.sheets import read_sheets
from tests.support.comparison import assert_matches_sql
from tests.support.tables import (
    make_minimal_tables,
    order,
    collect_sorted_rows,
    write_inputs,
)
from tests.support.workbooks import make_workbook_tabs, make_upload_row

STATEMENTS = sql_definitions.load()
REPORT_JOB_NAMES = [
    n for n in JOBS if re.match("dashboard_|answers_|last_n_days_kpis|sliced_kpis", n)
]


@pytest.fixture(scope="module")
def model_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("model"))
    publish_model(read_sheets(spark, awkward_dir), output_dir)
    return output_dir


def test_report_jobs_match_sql_using_only_stored_model(spark, awkward_dir, model_dir):
    def assert_job_matches_sql(name):
        assert_matches_sql(
            JOBS[name](spark, model_dir).toArrow(), STATEMENTS[name], awkward_dir
        )

    run_concurrently(
        spark, (partial(assert_job_matches_sql, name) for name in REPORT_JOB_NAMES)
    )


@pytest.mark.parametrize(
    "job",
    [
        plans.last_n_days_kpis,
        plans.sliced_kpis,
        partial(plans.headline_kpis, slicers=Slicers(months=[3])),
    ],
)
def test_query_prunes_month_partitions_and_skips_deduplication(
    spark, model_dir, job, capsys
):
    job(spark, model_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: .*(month_start#\d+ >=|month\(month_start)", plan
    )
    assert "hashpartitioning(order_id" not in plan


@pytest.mark.parametrize(("moves", "orders"), [(0, 6), (1, 7)])
def test_interrupted_republish_leaves_complete_model(
    spark, shop_dir, tmp_path, moves, orders
):
    output_dir = str(tmp_path / "model")
    tables = make_minimal_tables()
    publish_model(read_sheets(spark, shop_dir), output_dir)
    tables["order_rows"].append(order(11, "o10", "2023-03-16"))
    allowed_moves = iter([folders._move] * moves)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(folders, "_move", lambda *args: next(allowed_moves)(*args))
        publish_model(
            read_sheets(spark, write_inputs(tmp_path / "in", **tables)), output_dir
        )
    assert strict_model(spark, output_dir).sales().count() == orders


def test_product_update_recovers_orders_and_restates_profit(spark, tmp_path):
    # The workbook lowers the cost of p1 from 60 to 6, renames p2, omits p10's cost and adds p99.
    products = [
        ["p2", "Two", 170, 0, 0, 200],
        ["p10", "Ten", None, 0, 0, 50],
        ["p99", "New", 30],
    ]
    files = [make_upload_row(1, make_workbook_tabs({"Products": products}))]
    data_dir = write_inputs(
        tmp_path / "in", **make_minimal_tables(), workbook_files=files
    )
    for _ in range(2):
        assert collect_sorted_rows(
            plans.product_change_restatement(spark, data_dir, str(tmp_path / "out"))
        ) == [
            ("p1", 2021, "recosted", 1, 200, 80, 188, 108),
            ("p1", 2022, "recosted", 1, 300, 120, 282, 162),
            ("p10", 2021, "recosted", 1, 200, 60, 200, 140),
            ("p10", 2023, "recosted", 1, 300, 90, 300, 210),
            ("p99", 2023, "recovered", 1, 70, None, 40, 40),
        ]
    updated_kpis_df = plans.headline_kpis(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(updated_kpis_df, "sales", "profit") == [
        (1870, 470 + 660)
    ]
