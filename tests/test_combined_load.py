"""Tests for loading order sheets, workbooks and CSV extracts into a single fact table."""

from __future__ import annotations

from salesmart import plans
from salesmart.schemas import HEADERS
from tests.support.tables import make_minimal_tables, collect_sorted_rows, write_inputs
from tests.support.workbooks import make_workbook_tabs, sale, make_upload_row


def make_extract_lines(file_name, *order_ids, header=None):
    records = (f"{order_id},p1,l1,e1,c1,2022-11-07,7,1" for order_id in order_ids)
    lines = enumerate(
        [header or ",".join(HEADERS["order_rows"].values()), *records], start=1
    )
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]


def test_loads_each_order_from_highest_priority_feed_with_complete_record(
    spark, tmp_path
):
    # In the order sheets, o1 is complete while o6 and o7 are missing required fields.
    tabs = {
        "2021 Sales": [sale("o1"), sale("o6", 2), sale("o7", None)],
        "2022 Sales": [sale("o6", 9), sale("w1", product="p404")],
    }
    data_dir = write_inputs(
        tmp_path / "in",
        **make_minimal_tables(),
        workbook_files=[
            make_upload_row(
                1,
                make_workbook_tabs({"2021 Sales": [sale("superseded")]}),
                "north",
                day=1,
            ),
            make_upload_row(2, make_workbook_tabs(tabs), "north", day=2),
            make_upload_row(3, None, "south"),
        ],
        extract_lines=[
            *make_extract_lines("b.csv", "x1"),
            *make_extract_lines("a.csv", "o6", "o7", "x1"),
            *make_extract_lines("c.csv", "x2", header="wrong"),
        ],
    )
    output_dir = tmp_path / "out"
    for _ in range(2):
        fact_df = plans.combined_sales_load(spark, data_dir, str(output_dir))
        subset_df = fact_df.filter("source != 'sheet' OR order_id IN ('o1', 'o8')")
        assert collect_sorted_rows(
            subset_df, "order_id", "source", "origin", "line_sales", "matched"
        ) == [
            ("o1", "sheet", "2021 Sales", 200, True),
            ("o6", "workbook", "north", 20, True),
            ("o7", "extract", "a.csv", 7, True),
            ("o8", "sheet", "2023 Sales", 70, False),
            ("w1", "workbook", "north", 10, False),
            ("x1", "extract", "a.csv", 7, True),
        ]
    feed_log_df = spark.read.parquet(str(output_dir / "feed_log"))
    assert collect_sorted_rows(
        feed_log_df,
        "source",
        "rows_read",
        "rows_dropped",
        "rows_kept",
        "files_set_aside",
    ) == [
        ("extract", 5, 3, 2, 1),
        ("sheet", 10, 3, 7, 0),
        ("workbook", 5, 3, 2, 1),
    ]
