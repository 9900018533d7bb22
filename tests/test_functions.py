"""Test column expressions on boundary values, rounding ties and nulls."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from salesmart.functions import arithmetic, dates, formatting, labels, measures


def evaluate_on_values(spark, function, data_type, values):
    columns = [function(F.lit(value).cast(data_type)) for value in values]
    return dict(zip(values, spark.range(1).select(*columns).first(), strict=True))


@pytest.mark.parametrize(
    ("function", "kind", "expected"),
    [
        (
            formatting.dollars,
            "decimal(38,4)",
            {
                "12345.5": "$12,346",
                "2.5": "$2",
                "-40": "$-40",
                "-0.4": "$0",
                None: None,
            },
        ),
        (
            formatting.millions,
            "decimal(38,4)",
            {"1234565000": "$1234.56M", "-15000": "$-0.02M"},
        ),
        (
            formatting.percent,
            "double",
            {0.3145: "31.4%", 0.3155: "31.6%", 12.045: "1204.5%"},
        ),
        (
            formatting.signed_percent,
            "double",
            {0.025: "+2.5%", 0: "+0.0%", -0.011: "-1.1%"},
        ),
        (formatting.day_label, "date", {"2022-11-07": "07-Nov-2022", None: None}),
        (labels.kpi_arrow, "double", {0: "▲ 0.0%", -0.0125: "▼ 1.3%", None: None}),
        (
            labels.budget_title,
            "double",
            {
                0.285: "Budget achievement: 29%",
                -0.005: "Budget achievement: -1%",
                None: None,
            },
        ),
        (
            labels.margin_colour,
            "double",
            {0.4: labels.GOOD, 0.25: labels.CAUTION, 0.2499: labels.BAD, None: None},
        ),
        (
            labels.population_tier,
            "long",
            {
                500_000: "Large (500K+)",
                150_000: "Mid (150-500K)",
                0: "Small (<150K)",
                None: None,
            },
        ),
        (
            labels.product_sort_key,
            "string",
            {
                "Item 007": 7,
                "Item  3 ": 3,
                "Item": None,
                "Item 3b": None,
                "Item 3\n": None,
            },
        ),
        (
            dates.week_of_year,
            "date",
            {"2021-01-01": 1, "2021-01-04": 2, "2012-12-31": 54},
        ),
        (
            partial(dates.shift_period_end, months=-12),
            "date",
            {"2025-02-28": date(2024, 2, 29), "2024-02-28": date(2023, 2, 28)},
        ),
    ],
)
def test_expressions_handle_edge_cases(spark, function, kind, expected):
    assert evaluate_on_values(spark, function, kind, list(expected)) == expected


def test_equivalent_money_ratios_return_identical_doubles(spark):
    sales = (F.col("id") * Decimal("0.0035")).cast("decimal(38,4)")
    margins_df = spark.range(1, 5000).select(arithmetic.money_ratio(sales / 5, sales))
    assert margins_df.distinct().collect() == [(0.2,)]


def test_undefined_ratios_are_null(spark):
    one, zero = F.lit(1), F.lit(0)
    df = spark.range(1).select(
        arithmetic.safe_divide(one, zero), arithmetic.growth_rate(one, zero)
    )
    assert df.first() == (None, None)


def test_budget_status_tolerates_float_error_and_marks_zero_budget_missed(spark):
    cases = [
        (1, 0.1 * 3 / 0.3),
        (1, 0.3 / (0.1 * 3)),
        (1, 0.9),
        (1, 0.89),
        (0, None),
        (None, None),
    ]
    columns = [
        labels.budget_status(F.lit(budget), F.lit(ratio)) for budget, ratio in cases
    ]
    assert spark.range(1).select(*columns).first() == (
        "Met / Exceeded",
        "Met / Exceeded",
        "Near target",
        "Missed",
        "Missed",
        "No budget",
    )


def test_correlation_requires_variance_in_non_null_pairs(spark):
    x = F.col("id")
    result_df = spark.range(0, 70, 1, 7).agg(
        arithmetic.correlation(x, 3 - 2 * x),
        arithmetic.correlation(x, F.lit(0.1)),
        arithmetic.correlation(F.least(x, F.lit(5)), F.when(x > 5, x)),
    )
    assert result_df.first() == (pytest.approx(-1), None, None)


def test_selected_value_requires_exactly_one_distinct_value(spark):
    single, multiple = (
        arithmetic.selected_value(v, F.lit(-1)) for v in (F.lit(7), F.col("id"))
    )
    assert spark.range(3).agg(single, multiple).first() == (7, -1)
    assert spark.range(0).agg(single).first() == (-1,)


def test_unknown_measure_error_includes_name():
    with pytest.raises(ValueError, match="turnover"):
        measures.get_base_measures(["margin", "turnover"])
