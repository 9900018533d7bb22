"""Monthly sales seasonality and seasonal budget allocation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, total
from salesmart.operators.aggregates import (
    Levels,
    aggregate_at_levels,
    level_keys,
    sales_by,
)
from salesmart.operators.budget import MONTH_NUMBERS
from salesmart.operators.frames import explode_rows
from salesmart.session import materialize

MAX_ITERATIONS = 200
# Convergence is quadratic, so after a step this small the error is close to machine precision.
STEP_TOLERANCE = 1e-6
RESIDUAL_TOLERANCE = 1e-13


def monthly_sales_array(months: Sequence[int]) -> Column:
    """Aggregate `sales` into an array with one total for each of `months`, defaulting to 0."""
    return F.array(
        *(total("sales", F.col("month_number") == month) for month in months)
    )


def month_shares(orders_df: DataFrame, levels: Levels) -> DataFrame:
    """Return twelve rows per group with each month's `sales` and `share` of the group total."""
    keys = level_keys(levels)
    profiles_df = aggregate_at_levels(
        sales_by(orders_df, *keys, "month_number"),
        levels,
        monthly_sales_array(MONTH_NUMBERS).alias("profile"),
        total("sales").alias("all_months"),
    )
    months = explode_rows(
        {"month_number": F.lit(month).cast("long"), "sales": F.col("profile")[index]}
        for index, month in enumerate(MONTH_NUMBERS)
    )
    monthly_df = profiles_df.select("level", *keys, "all_months", months)
    return monthly_df.withColumn("share", money_ratio("sales", "all_months")).drop(
        "all_months"
    )


def rebalance_budget(
    annual_budget_df: DataFrame, monthly_df: DataFrame, phasing: Mapping[int, float]
) -> DataFrame:
    """Allocate each `annual_budget` by its location's seasonality, preserving company `phasing`.

    `monthly_df` has `sales` per location and `month_number`, which are clamped to a minimum of 1 so
    that every month can receive budget. These `base_sales` are scaled by one factor per location
    and one per month, so that each location sums to its annual budget and each month to its share
    of the phasing. Amounts and weights must be positive.
    """
    months = sorted(phasing)
    profiles_df = monthly_df.groupBy("location_id").agg(
        monthly_sales_array(MONTH_NUMBERS).alias("profile")
    )
    month_numbers = F.lit(months).cast("array<bigint>")
    base_sales = F.transform(
        month_numbers, lambda m: F.greatest(F.get("profile", m - 1), F.lit(1))
    )
    budget_df = annual_budget_df.join(profiles_df, "location_id", "left")
    budget_df = materialize(
        budget_df.select("location_id", "annual_budget", base_sales.alias("base_sales"))
    )

    weights = np.array([float(phasing[month]) for month in months])
    shares_df = _with_shares(
        budget_df, _solve_month_factors(budget_df, weights / weights.sum())
    )
    month_rows = F.inline(
        F.arrays_zip(month_numbers.alias("month_number"), "base_sales", "share")
    )
    return shares_df.select("location_id", "annual_budget", month_rows).select(
        "location_id",
        "month_number",
        "base_sales",
        (F.col("annual_budget") * F.col("share")).alias("budget"),
    )


def _with_shares(budget_df: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add `share`, an array of each location's monthly budget shares for the given factors."""
    factor_array = F.lit(factors.tolist()).cast("array<double>")
    return (
        budget_df.withColumn(
            "scaled", F.zip_with("base_sales", factor_array, lambda base, f: base * f)
        )
        .withColumn("whole", F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x))
        .withColumn("share", F.transform("scaled", lambda x: x / F.col("whole")))
    )


def _solve_month_factors(budget_df: DataFrame, target_shares: np.ndarray) -> np.ndarray:
    """Solve for the factors that give each month its target share of the total budget.

    Location factors follow row by row from the month factors, leaving a convex problem in at most
    twelve unknowns. Newton's method solves it in a few passes, each collecting one small matrix,
    whereas iterative proportional fitting can take thousands. Damping a step of range r to
    log(1 + r) guarantees progress from any starting point (Bach, "Self-concordant analysis
    for logistic regression", 2010).
    """
    log_factors = np.zeros(len(target_shares))
    if len(target_shares) < 2:
        return np.exp(log_factors)
    for _ in range(MAX_ITERATIONS):
        moments = _share_second_moments(budget_df, np.exp(log_factors))
        if moments.size == 0:
            break
        residual = target_shares - moments.sum(axis=1)
        if np.max(np.abs(residual) / target_shares) < RESIDUAL_TOLERANCE:
            break
        off_diagonal = moments - np.diag(np.diag(moments))
        hessian = np.diag(off_diagonal.sum(axis=1)) - off_diagonal
        # Only the ratios of the factors matter, so the first one stays fixed.
        step = np.concatenate([[0.0], np.linalg.solve(hessian[1:, 1:], residual[1:])])
        step_range = np.ptp(step)
        if step_range < STEP_TOLERANCE:
            return np.exp(log_factors + step)
        log_factors += step * np.log1p(step_range) / step_range
    else:
        raise ArithmeticError(
            f"The budget did not balance within {MAX_ITERATIONS} steps."
        )
    return np.exp(log_factors)


def _share_second_moments(budget_df: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Compute the budget-weighted mean of share[i] * share[j] for each pair of months i and j."""
    shares_df = _with_shares(budget_df, factors)
    exploded_df = shares_df.select(
        "annual_budget", "share", F.posexplode("share").alias("index", "own")
    )
    monthly_budget = F.col("annual_budget").cast("double") * F.col("own")
    sums = [F.sum(monthly_budget * F.col("share")[j]) for j in range(len(factors))]
    matrix = np.array(
        [row[1:] for row in sorted(exploded_df.groupBy("index").agg(*sums).collect())]
    )
    return matrix / matrix.sum()
