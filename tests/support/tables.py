"""Helpers for writing test input tables. All names, IDs and amounts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.schemas import INPUT_SCHEMAS

Row = Mapping[str, object]


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def order(
    row_id: int, order_id: str | None, day: str | None, **overrides: object
) -> dict:
    """Build an order row that defaults to one unit of p1 at 100, with valid foreign keys."""
    return {
        "row_id": row_id,
        "sheet_name": f"{(day or '2021')[:4]} Sales",
        "loaded_at": parse_utc_timestamp(day or "2021-01-01"),
        "order_id": order_id,
        "product_id": "p1",
        "location_id": "l1",
        "sales_person_id": "e1",
        "customer_id": "c1",
        "order_date": day and date.fromisoformat(day),
        "quantity": 1,
        "price": 100,
        **overrides,
    }


def add_rows(data_dir: Path, table_name: str, rows: Iterable[Row]) -> None:
    """Append rows to an input table as a new Parquet file. Omitted columns are null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))
    pq.write_table(part, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_inputs(data_dir: Path, **tables: Iterable[Row]) -> str:
    """Write the input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        add_rows(data_dir, name, tables.get(name, ()))
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) of a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_minimal_tables() -> dict[str, list[dict]]:
    """Build ten order rows and their master data, small enough to verify results by hand."""
    c2 = {"customer_id": "c2"}
    c3 = {"customer_id": "c3"}
    e2 = {"sales_person_id": "e2"}
    p2 = {"product_id": "p2", "price": 200}
    p10 = {"product_id": "p10", "price": 50}
    month_percents = (5, 5, 10, 10, 10, 10, 10, 10, 10, 10, 5, 5)
    budgets = {"l1": 220, "l2": 200, "l4": 100, "l9": 500}
    return {
        "order_rows": [
            order(1, "o1", "2021-01-01", quantity=2),
            order(2, "o2", "2021-03-15", location_id="l2", **p2, **e2, **c2),
            order(3, "o3", "2021-03-16", quantity=4, **p10, **c3),
            order(4, "o1", "2022-01-05", quantity=9),
            order(5, "o4", "2022-03-15", quantity=3, location_id="l2"),
            order(
                6, "o5", "2022-12-31", quantity=3, location_id="l3", **p2, **e2, **c2
            ),
            order(7, "o6", "2022-06-01", customer_id=None),
            order(8, "o7", "2022-06-02", quantity=None),
            order(9, "o8", "2023-02-01", product_id="p99", price=70, **e2, **c3),
            order(10, "o9", "2023-03-15", quantity=6, **p10, **e2, **c3),
        ],
        "product_sheet": [
            {
                "product_id": f"p{n}",
                "product_name": f"Item {n}",
                "unit_cost": c,
                "current_price": p,
            }
            for n, c, p in ((1, 60, 100), (2, 170, 200), (10, 35, 50))
        ],
        "location_sheet": [
            {
                "location_id": f"l{n}",
                "location_name": f"Town {n}",
                "county": "North" if n < 3 else "South",
                "state_code": "XB" if n < 3 else "XD",
                "population": population,
            }
            for n, population in enumerate(
                (500_000, 150_000, 149_999, 100_000), start=1
            )
        ],
        "customer_sheet": [
            {"customer_id": f"c{n}", "customer_name": name}
            for n, name in enumerate(("Ash", "Ash", "Birch"), start=1)
        ],
        "salesperson_sheet": [
            {"salesperson_id": f"e{n}", "salesperson_name": f"Seller {n}"}
            for n in (1, 2)
        ],
        "budget_sheet": [
            *(
                {
                    "sheet_row": n,
                    "month_number": n,
                    "allocation": Decimal(percent) / 100,
                }
                for n, percent in enumerate(month_percents, start=1)
            ),
            *(
                {"sheet_row": n, "location_id": location, "revenue": revenue}
                for n, (location, revenue) in enumerate(budgets.items(), start=13)
            ),
        ],
    }
