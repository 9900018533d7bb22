"""Tests for job outputs, input validation and the CLI."""

from __future__ import annotations

import csv
import logging
import re
from itertools import product
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from salesmart import cli, plans, sql_definitions
from salesmart.operators.quality import InvalidDimensionKeyError
from salesmart.plans.modelling.publishing import CONTROL_TOTAL_COLUMNS
from salesmart.plans.reporting.pages import DATASETS
from salesmart.schemas import HEADERS, SchemaMismatchError
from salesmart.session import shared_folder, shuffle_partitions, clone_session
from salesmart.sources.exports import write_csv, write_parquet
from salesmart.sources.extracts import read_extract_folder
from tests.support.awkward import EDGE_CASE_TEXTS
from tests.support.comparison import run_sql
from tests.support.tables import (
    add_rows,
    make_minimal_tables,
    collect_sorted_rows,
    write_inputs,
)
from tests.support.workbooks import make_workbook_tabs, sale, xlsx_bytes


def list_visible_names(folder):
    return {
        path.name for path in folder.iterdir() if not path.name.startswith(("_", "."))
    }


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map("".join, product('a,"\\\n\r \0', repeat=3))]
    rows = [(text, number, text) for number, text in enumerate((None, *texts))]
    df = spark.createDataFrame(rows, "first string, number long, last string")
    assert collect_sorted_rows(
        write_csv(df, str(tmp_path), "texts")
    ) == collect_sorted_rows(df)

    csv_reader_rows = []
    for part_path in (tmp_path / "texts").glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            csv_reader_rows += [
                (row["first"], row["last"]) for row in csv.DictReader(csv_file)
            ]
    assert sorted(csv_reader_rows) == sorted((text, text) for text in ("", *texts))


def test_write_parquet_overwrites_only_on_success_and_keeps_backup(spark, tmp_path):
    write_parquet(spark.range(1), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="stopped by the test"):
        failing_df = spark.range(1).filter(
            "assert_true(id < 0, 'stopped by the test') IS NULL"
        )
        write_parquet(failing_df, str(tmp_path), "numbers")
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 1

    assert write_parquet(spark.range(2), str(tmp_path), "numbers").count() == 2
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 1


def test_management_answers_sections_are_complete(spark, awkward_dir):
    answers = plans.management_answers(spark, awkward_dir).collect()
    assert {row.question for row in answers} == {*range(1, 23), None}
    assert len({(row.section, row.item, row.position) for row in answers}) == len(
        answers
    )
    assert all(
        row.heading and (row.display is None) == (row.value is None) for row in answers
    )

    statements = sql_definitions.load()
    for section in {row.section for row in answers}:
        sql_rows = run_sql(statements[f"answers_{section}"], awkward_dir).to_pylist()
        expected = sorted(
            (r["item"], float(r.get("value", r.get("sales")) or 0)) for r in sql_rows
        )
        actual = sorted(
            (row.item, row.value or 0) for row in answers if row.section == section
        )
        assert actual == [(item, pytest.approx(value)) for item, value in expected]


def test_cli_republishes_report_from_corrected_workbook(spark, tmp_path):
    workbook = tmp_path / "sales.xlsx"
    data_dir = str(tmp_path / "data")
    report_dir = tmp_path / "report"
    for quantity in (5, 123):
        workbook.write_bytes(
            xlsx_bytes(make_workbook_tabs({"2021 Sales": [sale("o1", quantity)]}))
        )
        cli.main(["import-workbooks", str(workbook), data_dir])
        cli.main(["report", data_dir, str(report_dir)])

    expected_outputs = {
        "sales_model",
        "model",
        "quality_log",
        "management_answers",
        "dashboard",
    }
    assert list_visible_names(report_dir) == expected_outputs
    assert list_visible_names(report_dir / "model") == set(CONTROL_TOTAL_COLUMNS)
    assert list_visible_names(report_dir / "dashboard") == set(DATASETS)
    fact_df = spark.read.csv(str(report_dir / "model" / "Fact_Sales"), header=True)
    assert collect_sorted_rows(fact_df, "order_id", "order_date", "quantity") == [
        ("o1", "2021-01-01", "123")
    ]
    answers_df = spark.read.parquet(str(report_dir / "management_answers")).filter(
        "question <= 3"
    )
    assert collect_sorted_rows(answers_df, "question", "display") == [
        (1, "$1,230"),
        (2, "$492"),
        (3, "40.0%"),
    ]


def test_report_raises_on_schema_mismatch_before_writing(spark, shop_dir, tmp_path):
    for name in make_minimal_tables():
        sheet_df = spark.read.parquet(f"{shop_dir}/{name}.parquet")
        sheet_df.withColumnRenamed("price", "amount").write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with pytest.raises(
        SchemaMismatchError, match=r"order_rows\.price should be .* but is missing"
    ):
        plans.sales_report_run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_duplicate_dimension_key_is_reported_and_fails_refresh(spark, tmp_path, caplog):
    data_dir = write_inputs(tmp_path, **make_minimal_tables())
    add_rows(tmp_path, "customer_sheet", [{"customer_id": "c1"}])
    with caplog.at_level(logging.WARNING):
        plans.key_integrity(spark, data_dir, str(tmp_path / "audit"))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/audit/key_breaches")
    ) == [("customer", 2)]
    assert "customer master has 2 rows" in caplog.text
    with pytest.raises(InvalidDimensionKeyError, match="customer 'c1' is on 2 rows"):
        plans.bi_model_refresh(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_run_applies_slicers_and_writes_result(spark, shop_dir, tmp_path):
    options = [
        "--years",
        "2022",
        "--states",
        "XB",
        "--format",
        "csv",
        "--output",
        str(tmp_path),
    ]
    cli.main(["run", "headline_kpis", shop_dir, *options])
    result_df = spark.read.csv(str(tmp_path / "result"), header=True)
    assert collect_sorted_rows(result_df, "sales") == [("300.0000",)]


def test_cli_run_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "column_profile", "anywhere", "--states", "XB"])
    assert "takes no slicers" in capsys.readouterr().err


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(cli.JOBS)


def test_loads_workbooks_and_extracts_from_folder(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "north.xlsx").write_bytes(
        xlsx_bytes(make_workbook_tabs({"2022 Sales": [sale("o1", 3)]}))
    )
    valid_line = "o1,p1,l1,e1,c1,2022-11-07,2,19.99"
    bad_price_line = "o2,p1,l1,e1,c1,2022-11-07,2,$85"
    header = ",".join(HEADERS["order_rows"].values())
    (input_dir / "till.csv").write_text(
        "\n".join([header, valid_line, bad_price_line, valid_line])
    )

    loaded_df = cli.load_workbook_folder(spark, str(input_dir), str(output_dir))
    assert collect_sorted_rows(loaded_df, "status", "sales") == [("loaded", 30)]
    cli.main(["load-extracts", str(input_dir), str(output_dir)])
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir / "orders")), "line_no", "quantity"
    ) == [(2, 2)]
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    assert collect_sorted_rows(quarantine_df, "line_no", "status", "line_text") == [
        (3, "bad_value", bad_price_line),
        (4, "duplicate", valid_line),
    ]


def test_extract_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 400)
    ]
    (tmp_path / "till.csv").write_bytes("\r\n".join(lines).encode())
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "500"})
    lines_df = read_extract_folder(session, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_no", "line_text") == list(
        enumerate(lines, start=1)
    )


def test_clone_session_inherits_config_without_modifying_original(cluster_like):
    cloned_session = clone_session(cluster_like, {"spark.sql.shuffle.partitions": "3"})
    assert (
        cloned_session.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    )
    assert (shuffle_partitions(cloned_session), shuffle_partitions(cluster_like)) == (
        3,
        8,
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert shared_folder(session) == "/shared"


def test_renamed_column_fails_all_jobs_that_read_orders(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **make_minimal_tables())
    (part_path,) = (tmp_path / "order_rows.parquet").iterdir()
    pq.write_table(
        pq.read_table(part_path).rename_columns({"price": "amount"}), part_path
    )
    exclude_pattern = re.compile(
        "workbook|extract|_upsert|t_dimension|n_dimension|_split|n_audit"
    )
    for name, job in cli.JOBS.items():
        if not exclude_pattern.search(name):
            with pytest.raises(SchemaMismatchError, match="price"):
                job(spark, data_dir)


def test_refresh_counts_failed_casts(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in", **make_minimal_tables())
    (part_path,) = (tmp_path / "in" / "order_rows.parquet").iterdir()
    arrow_table = (
        pq.read_table(part_path).slice(0, 3).drop_columns(["quantity", "price"])
    )
    arrow_table = arrow_table.append_column("quantity", [[2.9, 1.0, 4.0]])
    pq.write_table(
        arrow_table.append_column("price", [["100", "$200", "50"]]), part_path
    )

    monthly_df = plans.bi_model_refresh(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted_rows(monthly_df.filter("orders > 0"), "orders", "sales") == [
        (1, 200)
    ]
    failed_casts_df = spark.read.parquet(str(tmp_path / "out" / "Failed_Casts")).filter(
        "failed_casts > 0"
    )
    assert collect_sorted_rows(failed_casts_df) == [
        ("order_rows", "price", 1),
        ("order_rows", "quantity", 1),
    ]


def test_cli_runs_member_drill_through_on_published_model(spark, shop_dir, tmp_path):
    cli.main(["publish", shop_dir, str(tmp_path)])
    options = [
        "--member",
        "customer",
        "c2",
        "--years",
        "2021",
        "--output",
        str(tmp_path),
    ]
    cli.main(["run", "member_drill_through", str(tmp_path), *options])
    total_df = spark.read.parquet(str(tmp_path / "result")).filter(
        "breakdown = 'total'"
    )
    assert collect_sorted_rows(total_df, "member_id", "sales") == [("c2", 200)]
