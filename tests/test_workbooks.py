"""Tests for reading and loading workbooks, using synthetic valid and corrupt files."""

from __future__ import annotations

from collections import Counter
from contextlib import suppress
from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path
from zipfile import BadZipFile

import pyarrow.parquet as pq
import pytest

from salesmart import plans, streaming
from salesmart.schemas import HEADERS, WORKBOOK_TABS
from salesmart.sources.sheets import read_table
from salesmart.sources.workbooks import SALES_TABS, read_workbooks
from tests.support.tables import add_rows, collect_sorted_rows, write_inputs
from tests.support.workbooks import (
    make_workbook_tabs,
    parse_cells_with_regex,
    sale,
    make_upload_row,
    xlsx_bytes,
)

SALES_HEADERS = list(HEADERS["order_rows"].values())


def write_workbook_inputs(base_dir, *uploads, **tables):
    return write_inputs(base_dir / "in", workbook_files=uploads, **tables)


def test_cell_addresses_are_preserved_for_shared_and_inline_strings(spark, tmp_path):
    tabs = {"R&D": [[" a<b ", None, 1.5], [], ["", "two\nlines", "7"]], "Blank": []}
    data_dir = write_workbook_inputs(
        tmp_path,
        make_upload_row(1, tabs),
        make_upload_row(2, xlsx_bytes(tabs, shared=True)),
    )
    cells = [(1, 1, " a<b ", None), (1, 3, None, 1.5)]
    cells += [(3, 2, "two\nlines", None), (3, 3, "7", None)]
    assert collect_sorted_rows(plans.workbook_cells(spark, data_dir)) == [
        (file_id, "R&D", *cell) for file_id in (1, 2) for cell in cells
    ]


def test_parses_uncommon_cell_encodings(spark, tmp_path):
    rows_xml = (
        '<row r="4"><c r="AB4" t="str"><f>A1</f><v>a_x000D__x005F_x0041_</v></c>'
        '<c t="b"><v>1</v></c><c s="1"/><c t="e"><v>#N/A</v></c></row>'
        '<row><c t="inlineStr"><is><t>_xD83D__xDED2_</t><rPh><t>guide</t></rPh></is></c>'
        "<c><v>1E-3</v></c></row>"
    )
    cells_df = plans.workbook_cells(
        spark, write_workbook_inputs(tmp_path, make_upload_row(1, {"Odd": rows_xml}))
    )
    assert collect_sorted_rows(cells_df.drop("file_id", "sheet_name")) == [
        (4, 28, "a\r_x0041_", None),
        (4, 29, "1", None),
        (4, 31, "#N/A", None),
        (5, 1, "\U0001f6d2", None),
        (5, 2, None, 0.001),
    ]


def test_corrupt_files_yield_no_cells_and_are_reported(spark, tmp_path):
    valid_file = xlsx_bytes({"A": [["unspoilt"]]})
    corrupt_files = [
        None,
        b"",
        b"not a workbook",
        valid_file[:-30],
        valid_file.replace(b"nspoilt", b"xxxxxxx"),
    ]
    corrupt_files.append(xlsx_bytes({"A": [["fine"]], "B": "<row><c>"}))
    data_dir = write_workbook_inputs(
        tmp_path,
        *(
            make_upload_row(n, content)
            for n, content in enumerate([*corrupt_files, valid_file])
        ),
    )
    assert collect_sorted_rows(
        plans.workbook_cells(spark, data_dir, str(tmp_path)), "file_id"
    ) == [(6,)]
    reported_df = spark.read.parquet(str(tmp_path / "unreadable_files")).filter(
        "problem != ''"
    )
    assert collect_sorted_rows(reported_df, "file_id") == [(n,) for n in range(6)]
    unreadable_df = plans.workbook_schema_check(spark, data_dir).filter(
        "verdict = 'unreadable'"
    )
    assert unreadable_df.count() == 3 * len(corrupt_files)


def test_sales_columns_are_resolved_by_header_and_cast(spark, tmp_path):
    tab = [
        ["Price", "Order ID", "Quantity", "Order Date", "Price", "Remark"],
        [134.99000000000001, 4711, 2.0, 44197.75, 1],
        ["ask", "o2", 1.5, 1e9],
        [1e15, None, 1e19],
        [None, None, None, None, None, "only a remark"],
    ]
    data_dir = write_workbook_inputs(
        tmp_path, make_upload_row(1, {"2022 Sales": tab, "Notes": tab})
    )
    columns = (
        "row_no",
        "order_id",
        "product_id",
        "order_date",
        "quantity",
        "unit_price",
    )
    assert collect_sorted_rows(
        plans.workbook_sales_append(spark, data_dir), *columns, "failed_casts"
    ) == [
        (2, "4711", None, date(2021, 1, 1), 2, Decimal("134.99"), 0),
        (3, "o2", None, None, None, None, 3),
        (4, None, None, None, None, None, 2),
        (5, None, None, None, None, None, 0),
    ]


def test_schema_check_uses_earliest_available_tab_as_baseline(spark, tmp_path):
    def make_sales_tabs(*headers):
        return {
            tab: [list(names)]
            for tab, names in zip(SALES_TABS, headers)
            if names is not None
        }

    files = [
        make_sales_tabs("ab", ["a", None, "b"], "ab"),
        make_sales_tabs("ab", "ba", "abb"),
        make_sales_tabs(None, "", ""),
    ]
    data_dir = write_workbook_inputs(
        tmp_path, *(make_upload_row(n, tabs) for n, tabs in enumerate(files))
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(plans.workbook_schema_check(spark, data_dir))
    ] == [
        *[(2, "a|b", "same", True)] * 3,
        (2, "a|b", "same", False),
        (2, "b|a", "reordered", False),
        (3, "a|b|b", "different", False),
        (None, None, "missing", False),
        *[(0, "", "same", False)] * 2,
    ]


def test_star_load_processes_each_workbook_independently(spark, tmp_path):
    dirty_tabs = {
        "2021 Sales": [sale("o1", "n/a"), sale("o2", 2), sale("o3", product="p2")],
        "2022 Sales": [sale("o1", 3), sale("o2", 50), sale(None)],
        "Products": [["p1", "Listed twice", 999]],
        "Budgeting": [
            ["l1", "A", 70, "Jan", 1, 0.5],
            ["l1", "B", 30],
            ["l2", "C", 500],
        ],
    }
    missing_cost_tabs = {
        "2023 Sales": [sale("o1", product="p2")],
        "Products": [["p2", "No cost"]],
    }
    renamed_header_tabs = make_workbook_tabs(dirty_tabs) | {
        "Customers": [["Customer ID", "Name"]]
    }
    files = [
        make_workbook_tabs(dirty_tabs),
        make_workbook_tabs(missing_cost_tabs),
        make_workbook_tabs({}),
        renamed_header_tabs,
        None,
    ]
    data_dir = write_workbook_inputs(
        tmp_path, *(make_upload_row(n, tabs) for n, tabs in enumerate(files))
    )

    assert collect_sorted_rows(
        plans.workbook_star_load(spark, data_dir, str(tmp_path))
    ) == [
        (0, "loaded", 6, 3, 2, 50, 30, 100),
        (1, "loaded", 1, 1, 1, 10, 0, 0),
        (2, "loaded", 0, 0, 0, 0, 0, 0),
        (3, "invalid", *[None] * 6),
        (4, "unreadable", *[None] * 6),
    ]
    reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "Files")), "file_id", "reason"
        )
    )
    assert reasons[3] == "'Customers' lacks Customer Name"
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "Budget_Season"))) == [
        (0, "Jan", 1, 0.5)
    ]


def test_product_upsert_keeps_latest_records_and_is_idempotent(spark, tmp_path):
    def make_products_tab(*rows):
        return {
            "Products": [["Current Price", "Product ID", "Product Name", "Cost"], *rows]
        }

    master_rows = [
        {"product_id": f"p{n}", "product_name": "Old", "current_price": 5}
        for n in (1, 2, 3)
    ]
    data_dir = write_workbook_inputs(
        tmp_path,
        make_upload_row(
            9, make_products_tab([1, "p1", "Stale"], [5, "p2", "Old"]), day=1
        ),
        make_upload_row(1, make_products_tab([2, "p1", "Same day"]), day=2),
        make_upload_row(
            2,
            make_products_tab(["ask", "p1", "New"], [4, "p1", "Lower"], [7, "p4"], [8]),
            day=2,
        ),
        make_upload_row(
            3,
            {"Products": [["Product ID", "Product Name"], ["p3", "No prices"]]},
            day=3,
        ),
        product_sheet=master_rows,
    )
    expected = [
        ("p1", "New", None, None, 2, "updated"),
        ("p2", "Old", None, 5, 9, "unchanged"),
        ("p3", "Old", None, 5, None, "unchanged"),
        ("p4", None, None, 7, 2, "inserted"),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                plans.product_master_upsert(spark, data_dir, str(tmp_path))
            )
            == expected
        )
    add_rows(
        tmp_path / "in",
        "workbook_files",
        [make_upload_row(4, make_products_tab([6, "p2", "Old"]), day=4)],
    )
    expected[1] = ("p2", "Old", None, 6, 4, "updated")
    assert (
        collect_sorted_rows(plans.product_master_upsert(spark, data_dir, str(tmp_path)))
        == expected
    )


def test_consolidated_output_is_readable_by_downstream_jobs(spark, tmp_path):
    older_tabs = {
        "2021 Sales": [sale("o1", 100), sale("o2", 2)],
        "Budgeting": [
            ["l1", "A", 9999, "Jan", 1, 0.9],
            [None, None, None, "Feb", 2, 0.5],
        ],
    }
    newer_tabs = {
        "2023 Sales": [sale("o1", 1)],
        "Budgeting": [["l1", "A", 60, "Jan", 1, 0.5]],
    }
    data_dir = write_workbook_inputs(
        tmp_path,
        make_upload_row(
            1, make_workbook_tabs({"2021 Sales": [sale("withdrawn")]}), "north", day=1
        ),
        make_upload_row(2, make_workbook_tabs(older_tabs), "north", day=2),
        make_upload_row(3, make_workbook_tabs(newer_tabs), "south", day=3),
        make_upload_row(4, b"cut off", "south", day=4),
    )
    sheets_dir = str(tmp_path / "sheets")
    counts = dict(
        collect_sorted_rows(plans.workbook_consolidation(spark, data_dir, sheets_dir))
    )
    assert counts == dict.fromkeys(HEADERS, 1) | {"order_rows": 3, "budget_sheet": 3}
    total_df = plans.dashboard_budget(spark, sheets_dir).filter("dataset = 'total'")
    assert collect_sorted_rows(total_df, "actual", "budget") == [(30, 120)]


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    """Return the sample uploads, oldest first, each with parsed `tabs` (empty if unreadable)."""
    files = pq.read_table(f"{sample_dir}/workbook_files.parquet").to_pylist()
    for file in files:
        file["tabs"] = {}
        with suppress(BadZipFile):
            file["tabs"] = parse_cells_with_regex(file["file_bytes"] or b"")
    return sorted(files, key=lambda file: (file["modified_at"], file["file_id"]))


def get_tab_headers(file, tab):
    return [value for (row, _), value in file["tabs"].get(tab, {}).items() if row == 1]


def get_expected_records(file, *tabs):
    records = {}
    for tab in tabs:
        for (row, column), value in file["tabs"].get(tab, {}).items():
            if row > 1:
                records.setdefault((tab, row), {})[
                    file["tabs"][tab].get((1, column))
                ] = value
    return list(records.values())


def is_valid(file, sheets):
    tabs = [(tab, set(HEADERS[s].values())) for s in sheets for tab in WORKBOOK_TABS[s]]
    sales_headers_match = (
        len({tuple(get_tab_headers(file, tab)) for tab in SALES_TABS}) == 1
    )
    return sales_headers_match and all(
        headers <= set(get_tab_headers(file, tab)) for tab, headers in tabs
    )


def get_expected_orders(file):
    orders = {}
    for record in get_expected_records(file, *SALES_TABS):
        values = [record.get(header) for header in SALES_HEADERS]
        if None not in values and all(isinstance(value, float) for value in values[5:]):
            orders.setdefault(values[0], record)
    return list(orders.values())


def test_sample_cells_match_python_reference(spark, sample_dir, sample_files):
    expected = {
        (
            file["file_id"],
            tab,
            *address,
            *((None, v) if isinstance(v, float) else (v, None)),
        )
        for file in sample_files
        for tab, cells in file["tabs"].items()
        for address, v in cells.items()
    }
    actual = collect_sorted_rows(plans.workbook_cells(spark, sample_dir))
    assert len(actual) == len(expected) > 0
    assert set(actual) == expected


def money(value):
    return Decimal(f"{value:.4f}") if isinstance(value, float) else None


def test_sample_sales_rows_match_python_reference(spark, sample_dir, sample_files):
    converters = (lambda days: date(1899, 12, 30) + timedelta(days), int, money)
    expected = Counter()
    for file, tab in product(sample_files, SALES_TABS):
        for record in get_expected_records(file, tab):
            cells = [record.get(header) for header in SALES_HEADERS]
            typed_values = [
                f(v) if isinstance(v, float) else None
                for f, v in zip(converters, cells[5:])
            ]
            failed_casts = sum(isinstance(value, str) for value in cells[5:])
            expected[
                (file["file_id"], tab, *cells[:5], *typed_values, failed_casts)
            ] += 1
    actual = collect_sorted_rows(
        plans.workbook_sales_append(spark, sample_dir).drop("row_no")
    )
    assert Counter(actual) == expected


def test_sample_headers_match_python_reference(spark, sample_dir, sample_files):
    expected = []
    for file in sample_files:
        headers = [
            "|".join(get_tab_headers(file, t)) if t in file["tabs"] else None
            for t in SALES_TABS
        ]
        file_passes = None not in headers and len(set(headers)) == 1
        expected += [
            (file["file_id"], *tab_and_headers, file_passes)
            for tab_and_headers in zip(SALES_TABS, headers)
        ]
    actual_df = plans.workbook_schema_check(spark, sample_dir)
    assert collect_sorted_rows(
        actual_df, "file_id", "sheet_name", "headers", "file_passes"
    ) == sorted(expected)


def test_sample_product_master_matches_python_reference(
    spark, sample_dir, sample_files
):
    expected = {
        row["product_id"]: (
            row["product_name"],
            row["unit_cost"],
            row["current_price"],
            None,
        )
        for row in pq.read_table(f"{sample_dir}/product_sheet.parquet").to_pylist()
    }
    for file in sample_files:
        for row in reversed(get_expected_records(file, "Products")):
            amounts = money(row.get("Cost")), money(row.get("Current Price"))
            expected[row["Product ID"]] = (
                row.get("Product Name"),
                *amounts,
                file["file_id"],
            )
    actual = collect_sorted_rows(plans.product_master_upsert(spark, sample_dir))
    assert {row[0]: row[1:5] for row in actual} == expected


def test_sample_star_load_matches_python_reference(spark, sample_dir, sample_files):
    dimension_keys = {"Products": "Product ID", "Locations": "Location ID"}
    dimension_keys |= {"Sales People": "Salesperson ID", "Customers": "Customer ID"}
    expected = {}
    for file in (file for file in sample_files if is_valid(file, HEADERS)):
        dimensions = [
            {r.get(k): r for r in reversed(get_expected_records(file, t))}
            for t, k in dimension_keys.items()
        ]
        products, locations, *_ = dimensions
        orders = get_expected_orders(file)
        matched_orders = [
            o
            for o in orders
            if all(o[h] in dim for h, dim in zip(SALES_HEADERS[1:], dimensions))
        ]
        budgets = [
            r
            for r in get_expected_records(file, "Budgeting")
            if r.get("Location ID") in locations
        ]
        expected[file["file_id"]] = pytest.approx(
            [
                len(get_expected_records(file, *SALES_TABS)),
                len(orders),
                len(matched_orders),
                sum(o["Quantity"] * o["Price"] for o in matched_orders),
                sum(
                    o["Quantity"] * products[o["Product ID"]].get("Cost", 0)
                    for o in matched_orders
                ),
                sum(record.get("Revenue", 0) for record in budgets),
            ],
            rel=1e-12,
        )
    loaded_rows = (
        plans.workbook_star_load(spark, sample_dir)
        .filter("status = 'loaded'")
        .collect()
    )
    assert {row.file_id: list(map(float, row[2:])) for row in loaded_rows} == expected


def test_sample_intake_matches_python_reference(spark, sample_dir, sample_files):
    expected = {}
    for file in sample_files:
        state = expected.setdefault(file["file_path"], [0, 0, None, None, None])
        state[0] += 1
        if is_valid(file, ["order_rows"]):
            amounts = [
                money(o["Quantity"] * o["Price"]) for o in get_expected_orders(file)
            ]
            state[2:] = file["file_id"], len(amounts), sum(amounts)
        else:
            state[1] += 1
    actual = streaming.stream_workbook_intake(spark, sample_dir).collect()
    assert {path: state for path, *state in actual} == expected


def test_consolidation_loads_additional_years_and_keeps_row_ids_stable(spark, tmp_path):
    valid_2024_tabs = make_workbook_tabs({}) | {
        "2024 Sales": [SALES_HEADERS, sale("o24")]
    }
    invalid_2024_tabs = make_workbook_tabs({}) | {
        "2024 Sales": [["Order ID"], ["lost"]]
    }
    data_dir = write_workbook_inputs(
        tmp_path,
        make_upload_row(1, valid_2024_tabs),
        make_upload_row(2, invalid_2024_tabs),
    )

    def consolidate_and_read(table):
        plans.workbook_consolidation(spark, data_dir, str(tmp_path / "sheets"))
        return spark.read.parquet(str(tmp_path / "sheets" / table))

    (initial_row,) = collect_sorted_rows(
        consolidate_and_read("order_rows.parquet"), "row_id", "order_id", "sheet_name"
    )
    assert initial_row[1:] == ("o24", "2024 Sales")
    invalid_files_df = spark.read.parquet(str(tmp_path / "sheets" / "Files")).filter(
        "status = 'invalid'"
    )
    assert collect_sorted_rows(invalid_files_df, "reason") == [
        ("'2024 Sales' lacks sales headers",)
    ]

    new_upload = make_upload_row(
        3, make_workbook_tabs({"2021 Sales": [sale("o21")]}), day=2
    )
    add_rows(Path(data_dir), "workbook_files", [new_upload])
    rows = collect_sorted_rows(
        consolidate_and_read("order_rows.parquet"), "row_id", "order_id", "sheet_name"
    )
    assert [rows[0][1], rows[1]] == ["o21", initial_row]


@pytest.mark.parametrize(
    "job", [plans.workbook_star_load, streaming.stream_workbook_intake]
)
def test_per_workbook_sales_include_fractional_quantities(spark, tmp_path, job):
    data_dir = write_workbook_inputs(
        tmp_path,
        make_upload_row(1, make_workbook_tabs({"2021 Sales": [sale("o1", 2.5)]})),
    )
    assert collect_sorted_rows(job(spark, data_dir), "sales") == [(25,)]


def test_headers_only_read_emits_no_data_rows(spark, tmp_path):
    data_dir = write_workbook_inputs(
        tmp_path, make_upload_row(1, make_workbook_tabs({"2021 Sales": [sale("o1")]}))
    )
    decoded_df = read_workbooks(
        read_table(spark, data_dir, "workbook_files"), headers_only=True
    )
    assert collect_sorted_rows(decoded_df, "file_id", "row_no") == [(1, None)]
