"""Summary statistics, histograms, correlation and regression over per-member aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import correlation, total, has_multiple_values
from salesmart.operators.aggregates import Levels, aggregate_at_levels, level_keys
from salesmart.operators.frames import explode_rows, union_by_name

HISTOGRAM_BINS = 30
# Predictors this close to perfect correlation are effectively collinear in double precision.
COLLINEARITY_TOLERANCE = 1e-12


def summary_stats(totals_df: DataFrame, metric: str, threshold: float = 0) -> DataFrame:
    """Return one row with the min, max and mean of `metric` and counts above and below `threshold`."""
    return totals_df.agg(
        F.min(metric).alias(f"min_{metric}"),
        F.max(metric).alias(f"max_{metric}"),
        F.avg(metric).alias(f"avg_{metric}"),
        F.count_if(F.col(metric) > threshold).alias(f"above_{metric}"),
        F.count_if(F.col(metric) < threshold).alias(f"below_{metric}"),
    )


def sales_histogram(totals_df: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count `members` and sum `sales` in equal-width bins between the minimum and maximum sales.

    Empty bins are included. If all members have equal sales, there is a single bin. Binning uses
    decimal division, so a value exactly on an edge always falls in the upper bin.
    """
    extent = F.struct(
        F.min("sales").alias("low"), (F.max("sales") - F.min("sales")).alias("span")
    )
    bounds_df = totals_df.agg(extent.alias("extent"))
    min_sales = F.col("extent.low")
    sales_range = F.col("extent.span")

    bin_index = F.call_function(
        "div", (F.col("sales") - min_sales) * num_bins, sales_range
    )
    bin_number = F.when(sales_range == 0, 1).otherwise(
        F.least(bin_index + 1, F.lit(num_bins))
    )
    binned_df = totals_df.select(
        "sales", bounds_df.scalar().alias("extent")
    ).withColumn("bin", bin_number)
    last_bin = F.when(sales_range == 0, 1).when(sales_range > 0, num_bins).cast("long")
    all_bins_df = bounds_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(1).cast("long"), last_bin))
    )

    histogram = union_by_name([binned_df, all_bins_df]).groupBy("bin", "extent")
    histogram = histogram.agg(
        F.count("sales").alias("members"), total("sales").alias("sales")
    )
    lower, upper = (
        (min_sales * num_bins + sales_range * edge_index).cast("double") / num_bins
        for edge_index in (F.col("bin") - 1, F.col("bin"))
    )
    return histogram.select(
        "bin", lower.alias("lower_edge"), upper.alias("upper_edge"), "members", "sales"
    )


def correlations(
    df: DataFrame, metric: str, factors: Sequence[str], levels: Levels
) -> DataFrame:
    """Compute the count of `points` and the `correlation` with `metric` per group and `factor`."""
    stats_df = aggregate_at_levels(
        df,
        levels,
        *(F.count(name).alias(f"points_{name}") for name in factors),
        *(correlation(metric, name).alias(f"r_{name}") for name in factors),
    )
    factor_rows = explode_rows(
        {
            "factor": F.lit(n),
            "points": F.col(f"points_{n}"),
            "correlation": F.col(f"r_{n}"),
        }
        for n in factors
    )
    return stats_df.select("level", *level_keys(levels), factor_rows)


def fit_power_law(
    df: DataFrame, target: str, predictor_a: str, predictor_b: str
) -> DataFrame:
    """Fit `target = c * predictor_a^a * predictor_b^b` by log-log least squares.

    Both predictors must be positive. Rows with a positive target are flagged `in_training`. Every
    row gets `expected_<target>`, `<predictor_a>_coef` and `<predictor_b>_coef`, which are null
    unless the solution is unique. With two predictors the normal equations have a closed form, so
    the fit takes a single aggregation.
    """
    in_training = F.col(target) > 0
    y, u, v = (
        F.log(F.col(name).cast("double")) for name in (target, predictor_a, predictor_b)
    )
    var_u = F.var_pop(u)
    var_v = F.var_pop(v)
    cov_uv = F.covar_pop(u, v)
    cov_uy = F.covar_pop(u, y)
    cov_vy = F.covar_pop(v, y)
    determinant = var_u * var_v - cov_uv * cov_uv
    a = F.try_divide(cov_uy * var_v - cov_vy * cov_uv, determinant)
    b = F.try_divide(cov_vy * var_u - cov_uy * cov_uv, determinant)
    log_c = F.avg(y) - a * F.avg(u) - b * F.avg(v)
    is_unique = (
        has_multiple_values(u)
        & has_multiple_values(v)
        & (determinant > COLLINEARITY_TOLERANCE * var_u * var_v)
    )
    solution = F.when(
        is_unique, F.struct(log_c.alias("log_c"), a.alias("a"), b.alias("b"))
    )

    fit = F.col("_fit")
    return (
        df.withColumn("_fit", df.filter(in_training).agg(solution).scalar())
        .withColumns(
            {
                "in_training": in_training,
                f"expected_{target}": F.exp(fit["log_c"] + fit["a"] * u + fit["b"] * v),
                f"{predictor_a}_coef": fit["a"],
                f"{predictor_b}_coef": fit["b"],
            }
        )
        .drop("_fit")
    )
