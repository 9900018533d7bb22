"""Test stored table and stream consistency across batching, late data, replays and failures."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from salesmart import plans, sql_definitions, streaming, strict_model
from salesmart.plans.intake.merges import monthly_summary_table
from salesmart.schemas import TEXT, LONG, schema_of
from salesmart.sources import stored_tables
from salesmart.sources.stored_tables import StoredTable
from salesmart.streaming.base import MissingState, read_stream
from salesmart.streaming.sales_fact import EnrichedSales
from salesmart.streaming.workbook_intake import WorkbookIntake
from tests.support.awkward import make_edge_case_tables
from tests.support.comparison import assert_matches_sql
from tests.support.tables import (
    add_rows,
    make_minimal_tables,
    parse_utc_timestamp,
    order,
    collect_sorted_rows,
    write_inputs,
)
from tests.support.workbooks import make_workbook_tabs, sale, make_upload_row

STATEMENTS = sql_definitions.load()


def fail_after_writes(patch, max_writes):
    """Make the job fail immediately after completing `max_writes` writes to stored tables."""
    original_write = stored_tables.replace_folder
    call_counter = count(1)

    def failing_write(*args):
        call_number = next(call_counter)
        if call_number <= max_writes:
            original_write(*args)
        if call_number >= max_writes:
            raise OSError("stopped by the test")

    patch.setattr(stored_tables, "replace_folder", failing_write)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "table"), ["key"], schema_of(key=TEXT, place=LONG)
    )


def entries(spark, values):
    return spark.sql(f"SELECT * FROM VALUES {values} AS entries(key, place)")


def test_upsert_stores_only_changed_rows(spark, table):
    table.upsert(0, entries(spark, "('a', 5), ('a', 7), ('b', 2)"), "place")
    table.upsert(1, entries(spark, "('a', 1), ('b', 2), ('b', 3), ('c', 9)"), "place")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", 9)]
    assert collect_sorted_rows(table.changes(1)) == [
        ("a", 1, 1),
        ("a", 5, -1),
        ("c", 9, 1),
    ]


def test_uncommitted_batch_is_ignored_and_overwritten(spark, table):
    entries(spark, "('partial', 1L)").write.parquet(f"{table.path}/batch=0/sign=1")
    assert table.read().isEmpty()
    for key in ("first", "replayed"):
        table.append(0, entries(spark, f"('{key}', 1)"))
    assert collect_sorted_rows(table.read()) == [("first", 1)]


def test_compaction_preserves_rows_latest_changes_and_idempotency(spark, table):
    for batch_id, values in enumerate(
        ["('a', 9), ('b', 9)", "('a', 8), ('c', 8)", "('b', 7)"]
    ):
        table.upsert(batch_id, entries(spark, values), "place")
    table.compact()
    assert len(table.batches()) == 2
    assert collect_sorted_rows(table.changes(2)) == [("b", 7, 1), ("b", 9, -1)]

    table.append(1, entries(spark, "('replayed', 1)"))
    table.upsert(table.next_batch(), entries(spark, "('c', 6)"), "place")
    assert collect_sorted_rows(table.read()) == [("a", 8), ("b", 7), ("c", 6)]


def test_out_of_order_batch_is_rejected(spark, table):
    table.append(5, entries(spark, "('a', 1)"))
    with pytest.raises(ValueError, match="too late"):
        table.append(4, entries(spark, "('b', 1)"))


@pytest.mark.parametrize(
    ("job", "writes"),
    [
        (streaming.stream_enriched_sales, 1),
        (streaming.stream_daily_sales, 1),
        (streaming.stream_budget_tracker, 2),
        (streaming.stream_top_products, 2),
        (streaming.stream_load_monitor, 0),
        (streaming.stream_load_monitor, 1),
    ],
)
def test_stream_matches_full_load_after_mid_batch_failure(spark, tmp_path, job, writes):
    tables = make_edge_case_tables(2, date(2023, 5, 30))
    # The first batch holds every row that will be superseded, including the latest-dated one.
    rows = sorted(
        tables.pop("order_rows"), key=lambda row: (row["row_id"] != -1, -row["row_id"])
    )
    input_dir = write_inputs(tmp_path / "in", order_rows=rows[:300], **tables)
    output_dir = str(tmp_path / "out")
    statement = STATEMENTS[job.__name__]
    assert_matches_sql(
        job(spark, input_dir, output_dir).toArrow(), statement, input_dir
    )

    add_rows(tmp_path / "in", "order_rows", rows[500:])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        fail_after_writes(patch, writes)
        job(spark, input_dir, output_dir)

    add_rows(tmp_path / "in", "order_rows", rows[300:500])
    assert_matches_sql(
        job(spark, input_dir, output_dir).toArrow(), statement, input_dir
    )


@pytest.mark.parametrize(
    ("job", "writes"),
    [
        (plans.fact_incremental_merge, 2),
        (plans.monthly_summary_refresh, 3),
        (plans.monthly_summary_refresh, 4),
    ],
)
def test_merge_is_resumable_and_idempotent(spark, awkward_dir, tmp_path, job, writes):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped by"
    ):
        fail_after_writes(patch, writes)
        job(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result_df = job(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(result_df.toArrow(), STATEMENTS[job.__name__], awkward_dir)


def test_late_row_with_lower_row_id_moves_order_to_another_month(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    add_rows(tmp_path / "in", "order_rows", [order(5, "o1", "2022-03-01")])
    assert plans.monthly_summary_refresh(spark, input_dir, output_dir).isEmpty()

    late_row = order(
        1, "o1", "2022-04-01", quantity=2, loaded_at=parse_utc_timestamp("2023-01-01")
    )
    add_rows(tmp_path / "in", "order_rows", [late_row])
    assert collect_sorted_rows(
        plans.monthly_summary_refresh(spark, input_dir, output_dir)
    ) == [
        ("l1", date(2022, 3, 1), "delete", 1, 100, None, None),
        ("l1", date(2022, 4, 1), "insert", None, None, 1, 200),
    ]
    assert collect_sorted_rows(monthly_summary_table(spark, output_dir).read()) == [
        ("l1", date(2022, 4, 1), 1, 200)
    ]


def test_merge_includes_late_rows_for_already_merged_month(spark, tmp_path):
    for number in (1, 2):
        add_rows(
            tmp_path / "in",
            "order_rows",
            [order(number, f"o{number}", f"2023-02-0{number}")],
        )
        fact_df = plans.fact_incremental_merge(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        assert fact_df.count() == number


def test_earlier_row_with_unknown_id_permanently_removes_order(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", **make_minimal_tables())
    job = EnrichedSales(spark, str(tmp_path / "out"), strict_model(spark, input_dir))
    add_rows(
        tmp_path / "in",
        "order_rows",
        [order(0, "o2", "2021-01-01", customer_id="nobody")],
    )
    add_rows(tmp_path / "in", "order_rows", [order(11, "o2", "2021-01-01")])
    fact_df = job.catch_up(
        read_stream(spark, input_dir, "order_rows", files_per_batch=1)
    )

    assert job.fact.batches() == [0, 1, 2]
    assert collect_sorted_rows(fact_df, "order_id") == [
        ("o1",),
        ("o3",),
        ("o4",),
        ("o5",),
        ("o9",),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "row_id", "reason") == [
        (0, "unknown_id"),
        (7, "missing_value"),
        (8, "missing_value"),
        (9, "unknown_id"),
    ]


def test_only_newer_valid_workbook_replaces_orders_for_same_path(spark, tmp_path):
    def upload(file_id, path, day, *order_ids):
        return make_upload_row(
            file_id,
            make_workbook_tabs({"2022 Sales": list(map(sale, order_ids))}),
            path,
            day,
        )

    batches = [
        [
            upload(1, "north", 2, "a", "b"),
            upload(2, "south", 2, "a"),
            make_upload_row(3, None, "west"),
        ],
        [
            upload(4, "north", 3, "c"),
            upload(5, "south", 3),
            make_upload_row(6, {"X": []}, "north", 9),
        ],
        [upload(7, "north", 1, "older")],
    ]
    job = WorkbookIntake(spark, str(tmp_path / "out"))
    for files in batches:
        add_rows(tmp_path / "in", "workbook_files", files)
        result_df = job.catch_up(
            read_stream(spark, str(tmp_path / "in"), "workbook_files")
        )

    assert collect_sorted_rows(result_df) == [
        ("north", 4, 1, 4, 1, 10),
        ("south", 2, 0, 5, 0, 0),
        ("west", 1, 1, None, None, None),
    ]
    assert collect_sorted_rows(job.orders.read(), "order_id") == [("c",)]
    assert (
        "'2021 Sales' is missing"
        in dict(collect_sorted_rows(job.arrivals.read(), "file_id", "reason"))[6]
    )


LATE_ARRIVALS = [
    [order(10, "o1", "2022-05-01"), order(11, "o2", "2023-03-10")],
    # Timestamps: at the high-water mark, earlier that month, in a prior month, in the initial load.
    [
        order(12, "o3", "2023-03-10"),
        order(13, "o4", "2023-03-02"),
        order(14, "o5", "2023-01-05"),
    ],
    [order(15, "o6", "2022-05-02"), order(16, "o2", "2022-06-01")],
]


@pytest.mark.parametrize(
    "job", [plans.fact_incremental_merge, plans.monthly_summary_refresh]
)
def test_incremental_run_matches_full_load_regardless_of_timestamps(
    spark, tmp_path, job
):
    in_dir = write_inputs(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    for rows in LATE_ARRIVALS:
        add_rows(tmp_path / "in", "order_rows", rows)
        assert_matches_sql(
            job(spark, in_dir, out_dir).toArrow(), STATEMENTS[job.__name__], in_dir
        )


def test_compaction_limits_directories_and_small_batch_prunes_files(spark, table):
    table = replace(table, fan_in=3, rows_per_file=20)
    for batch_id in range(13):
        # Each batch inserts 100 new keys and updates ten keys from the previous batch.
        keys_df = spark.range(max(100 * batch_id - 10, 0), 100 * batch_id + 100)
        batch_df = keys_df.selectExpr(
            "lpad(id, 5, '0') AS key", f"{99 - batch_id} AS place"
        )
        table.upsert(batch_id, batch_df, "place")
    expected = {f"{n:05}": 99 - min((n + 10) // 100, 12) for n in range(1300)}
    assert dict(collect_sorted_rows(table.read())) == expected
    assert table.batches() == [8, 11, 12]
    assert len(list(Path(table.path).glob("[bf]*"))) <= 6

    small_batch_df = entries(spark, "('00895', 1), ('00002', 1), (NULL, 1)")
    assert (
        len(table._read_near(small_batch_df).inputFiles())
        < len(table.read().inputFiles()) / 8
    )
    table.upsert(13, small_batch_df, "place")
    assert collect_sorted_rows(table.changes(13).filter("sign < 0")) == [
        ("00002", 99, -1),
        ("00895", 90, -1),
    ]


def test_interrupted_compaction_loses_no_data(spark, table):
    for batch_id in range(3):
        table.append(batch_id, entries(spark, f"('k{batch_id}', 1)"))
    table.compact()
    (success_marker,) = Path(table.path).glob("fold=*/bounds/_SUCCESS")
    success_marker.unlink()
    assert (table.batches(), table.read().count()) == ([0, 1, 2], 3)
    table.compact()
    assert (table.batches(), table.read().count()) == ([1, 2], 3)


def test_stream_restart_raises_when_state_is_missing(spark, shop_dir, tmp_path):
    streaming.stream_daily_sales(spark, shop_dir, str(tmp_path))
    (tmp_path / "orders").rename(tmp_path / "mislaid")
    with pytest.raises(MissingState, match="orders lacks batch 0"):
        streaming.stream_daily_sales(spark, shop_dir, str(tmp_path))
