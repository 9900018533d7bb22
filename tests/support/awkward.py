"""Input tables that cover the edge cases in a few hundred rows.

All data is synthetic, including the deliberately malformed text. Values are sampled from short
lists so that ties, exact threshold values and zero totals are common.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from salesmart.schemas import HEADERS
from tests.support.tables import parse_utc_timestamp

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "ends\\",
    '\\"',
    "two\nlines",
    "dos\r\nline",
    "mac\rline",
    "tab\t",
    "#note",
    "null",
    "NaN",
    "café",
    "café",
    "\U0001f6d2 7",
    "Ａ",
    "long " * 1200,
)
PRODUCT_NAMES = (
    "Item 2",
    "Item 10",
    "Item 002",
    "Item  7 ",
    "Item",
    "Item 3b",
    "A B 4",
    "A 5\n",
)
FIRST_DAY = date(2020, 12, 20)


def make_edge_case_tables(
    seed: int, last_day: date, orders: int = 700
) -> dict[str, list[dict]]:
    """Generate the raw sheets and CSV extracts, with the latest valid order on `last_day`."""
    rng = Random(seed)

    def sample_value(values: Sequence, null_rate: float = 0.08) -> object:
        return None if rng.random() < null_rate else rng.choice(values)

    def sample_foreign_key(prefix: str, key_count: int) -> object:
        unmatched_keys = [f"{prefix}-999", f"{prefix.lower()}-1", f"{prefix}-1 ", ""]
        pool = (
            unmatched_keys
            if rng.random() < 0.03
            else [f"{prefix}-{n}" for n in range(1, key_count - 1)]
        )
        return f"{prefix}-1" if rng.random() < 0.3 else sample_value(pool, 0.02)

    def make_order_row(row_id: int) -> dict:
        day = FIRST_DAY + timedelta(days=rng.randint(0, (last_day - FIRST_DAY).days))
        if rng.random() < 0.3:
            day = max(
                FIRST_DAY, day.replace(day=1) - timedelta(days=rng.choice((0, 1, 2)))
            )
        load_delay = timedelta(hours=rng.choice((-30, 0, 23, 191, 192, 9000)))
        order_ids = (
            "PENDING",
            "",
            *(f"SO-{rng.randrange(4 * orders)}" for _ in range(12)),
        )
        return {
            "row_id": row_id,
            "sheet_name": f"{rng.randint(2021, 2023)} Sales",
            "loaded_at": min(
                parse_utc_timestamp(str(day)) + load_delay,
                parse_utc_timestamp("2023-02-28T23:30"),
            ),
            "order_id": sample_value(order_ids, 0.02),
            "product_id": sample_foreign_key("SKU", 40),
            "location_id": sample_foreign_key("LOC", 24),
            "sales_person_id": sample_foreign_key("REP", 20),
            "customer_id": sample_foreign_key("CU", 60),
            "order_date": sample_value([day], 0.02),
            "quantity": sample_value((-2, -1, 0, 1, 1, 1, 1, 2, 2), 0.02),
            "price": sample_value((0, Decimal("12.5"), 100, 100, 100, 100), 0.02),
        }

    rows = [
        make_order_row(row_id) for row_id in rng.sample(range(1, 10 * orders), orders)
    ]
    valid_fields = {
        "product_id": "SKU-2",
        "location_id": "LOC-2",
        "sales_person_id": "REP-2",
    }
    valid_fields |= {
        "customer_id": "CU-2",
        "quantity": 1,
        "price": 100,
        "order_id": "LAST",
    }
    rows[0] |= {**valid_fields, "row_id": -2, "order_date": last_day}
    rows[1] |= {
        **valid_fields,
        "row_id": -1,
        "order_date": last_day + timedelta(days=400),
    }

    names = (*EDGE_CASE_TEXTS, "Ash", "Ash", "ash")
    months = (1, 2, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, None)
    return {
        "order_rows": rows,
        "product_sheet": [
            {
                "product_id": f"SKU-{n}",
                "product_name": sample_value(
                    (*PRODUCT_NAMES, *names[:6], "Item " + "9" * 19)
                ),
                "unit_cost": sample_value((0, 60, 75, 80, 80, 120)),
                "original_sale_price": sample_value((100, 100, 90)),
                "discount": sample_value((0, 0, 0, -5)),
                "current_price": sample_value((0, Decimal("99.9999"), 100, 100, 100)),
            }
            for n in range(1, 41)
        ],
        "location_sheet": [
            {
                "location_id": f"LOC-{n}",
                "location_name": sample_value(names[:4]),
                "county": sample_value(("North", "north", "South", "")),
                "state_code": sample_value(("XB", "XD", "XG", "")),
                "state_name": sample_value(("Upland", "Lowland", "")),
                "latitude": sample_value((0.0, -0.0, 31.5)),
                "longitude": sample_value((-40.25,)),
                "population": sample_value(
                    (0, 149_999, 150_000, 500_000, 500_001, 800_000, 800_000)
                ),
                "households": sample_value((0, 50_000)),
                "median_income": sample_value((0, 40_000, 55_000, 70_000)),
            }
            for n in range(1, 25)
        ],
        "customer_sheet": [
            {"customer_id": f"CU-{n}", "customer_name": sample_value(names)}
            for n in range(1, 61)
        ],
        "salesperson_sheet": [
            {"salesperson_id": f"REP-{n}", "salesperson_name": sample_value(names)}
            for n in range(1, 21)
        ],
        "budget_sheet": [
            {
                "sheet_row": n + 2,
                "location_id": sample_foreign_key("LOC", 27),
                "budget_name": sample_value(names[:4]),
                "revenue": sample_value((0, -100, 100, 200, 400, 1000)),
                "month_number": month,
                "allocation": sample_value(
                    (0, Decimal("0.05"), Decimal("0.1"), Decimal("0.125"))
                ),
            }
            for n, month in enumerate((*months, *[None] * 26))
        ],
        "extract_lines": _make_extract_lines(rng),
    }


def _make_extract_lines(rng: Random) -> list[dict]:
    edge_case_fields = {
        "Order Date": (
            "2023-02-29",
            "2023-2-01",
            "01/02/2023",
            " 2023-01-01",
            "2024-02-29",
            "",
        ),
        "Quantity": (
            "+1",
            "1.0",
            "-0",
            "007",
            str(2**63),
            str(-(2**63)),
            "٣",
            "1 ",
            '""',
        ),
        "Price": (
            "$85",
            '"1,249.00"',
            "1.",
            ".5",
            "1.00001",
            "9" * 16,
            "9" * 15,
            "-1.5",
            "1e2",
        ),
    }
    edge_case_ids = (
        '"a,""b"""',
        'a"b',
        '"a"b',
        '"open',
        ' "a"',
        '""',
        "",
        " ",
        "x,y",
        "\\",
        '""""',
    )
    lines = []
    for file_index in range(12):
        headers = rng.sample(list(HEADERS["order_rows"].values()), 8)
        header_variants = [headers, [f'"{name}"' for name in headers]] * 4
        header_variants += [
            headers[:7],
            [*headers, "Note"],
            [*headers[:7], headers[0]],
            None,
        ]
        texts = [
            header_variants[file_index] and ",".join(header_variants[file_index]),
            "",
            ",".join(headers),
        ]
        for _ in range(40):
            valid_fields = {
                "Order Date": "2022-11-07",
                "Quantity": "2",
                "Price": "19.99",
            }
            fields = {
                name: valid_fields.get(name, f"id-{rng.randrange(150)}")
                for name in headers
            }
            if rng.random() < 0.6:
                name = rng.choice(headers)
                fields[name] = rng.choice(edge_case_fields.get(name, edge_case_ids))
            texts.append(",".join(fields.values()))
        lines += [
            {
                "file_name": f"till-{file_index}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(texts, start=1)
            if text is not None
        ]
    return lines + lines[:60]
