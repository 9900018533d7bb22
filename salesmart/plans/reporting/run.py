"""End-to-end report job: model tables, quality log, answer sheet and dashboard datasets."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import total
from salesmart.model import strict_model
from salesmart.operators.frames import union_by_name
from salesmart.operators.ranking import pareto
from salesmart.plans.audits.sheets import build_quality_log
from salesmart.plans.modelling.stored import publish_model
from salesmart.plans.reporting.answer_sheet import answer_sheet
from salesmart.plans.reporting.pages import DATASETS
from salesmart.plans.reporting.totals import ReportTotals
from salesmart.schemas import SHEET_SCHEMAS
from salesmart.session import output_folder, run_concurrently
from salesmart.slicing import NO_SLICERS, SlicedModel, Slicers, Where
from salesmart.sources.exports import write_csv, write_parquet, write_tables
from salesmart.sources.sheets import check_schemas
from salesmart.years import DEFAULT_YEARS, ReportYears

# Slicers for the recurring review of last year's peak months in three states. Excludes low-priced
# products, walk-in customers and the house account.
PEAK_SEASON_REVIEW = Slicers(
    years=[2022],
    months=[3, 4, 11, 12],
    states=["XB", "XD", "XM"],
    products=Where("list_price >= 50"),
    customers=Where("customer_id != 'CU-1'"),
    salespeople=Where("salesperson_id != 'REP-1'"),
)


def sales_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: ReportYears = DEFAULT_YEARS,
) -> DataFrame:
    """Validate the raw sheet schemas and publish the full report.

    Returns one row of control totals per dashboard page; see `publish_report`.
    """
    sheets = check_schemas(spark, data_dir, SHEET_SCHEMAS)
    return publish_report(sheets, output_folder(spark, output_dir, "report"), years)


def publish_report(
    sheets: Mapping[str, DataFrame], output_dir: str, years: ReportYears = DEFAULT_YEARS
) -> DataFrame:
    """Write `model/` (CSV), `quality_log`, `management_answers` and `dashboard/` (Parquet).

    All outputs derive from the stored model, which is published first and kept for later queries.
    Each output overwrites its previous version, so an interrupted run can safely be rerun.
    Returns each page's member count and total sales, read from the published datasets. Sales must
    reconcile across all pages except the budget page, which covers only complete years.
    """
    model = publish_model(sheets, output_dir, years)
    quality_log = build_quality_log(sheets["order_rows"], model)
    tasks = [
        lambda: _publish_results(
            ReportTotals(SlicedModel(model, NO_SLICERS)), output_dir
        ),
        lambda: write_tables(model.tables(), f"{output_dir}/model", write_csv),
        lambda: write_parquet(quality_log, output_dir, "quality_log"),
    ]
    published, *_ = run_concurrently(quality_log.sparkSession, tasks)
    return _page_control_totals(published)


def sliced_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: ReportYears = DEFAULT_YEARS,
    slicers: Slicers = PEAK_SEASON_REVIEW,
) -> DataFrame:
    """Publish the answer sheet and dashboard pages for `slicers` (default: peak season review).

    Returns sales, share and rank for every member of each published page. Salespeople also have
    prior-year sales for the selected years, and locations have their budget for the selected dates.
    """
    totals = ReportTotals(SlicedModel(strict_model(spark, data_dir, years), slicers))
    published = _publish_results(
        totals, output_folder(spark, output_dir, "sliced-report")
    )
    py_sales = totals.members("salesperson").select("salesperson_id", "py_sales")
    budgets = (
        published["budget"]
        .filter("dataset = 'location'")
        .withColumnRenamed("actual", "sales")
    )
    pages = {
        "executive": (published["trends"].agg(total("sales").alias("sales")), "'all'"),
        "trends": (published["trends"], "string(order_date)"),
        "products": (published["products"], "product_id"),
        "customers": (published["customers"], "customer_id"),
        "team": (
            published["team"].join(py_sales, "salesperson_id"),
            "salesperson_id",
            "py_sales",
        ),
        "territory": (published["territory"], "location_id"),
        "budget": (budgets, "label", "budget"),
    }
    members = union_by_name(
        df.selectExpr(
            f"'{page}' AS page", f"{member_expr} AS member", "sales", *extra_cols
        )
        for page, (df, member_expr, *extra_cols) in pages.items()
    )
    ranked = pareto(members, ["member"], ["page"])
    return ranked.select(
        "page", "member", "sales", "share", "sales_rank", "py_sales", "budget"
    )


def _publish_results(totals: ReportTotals, output_dir: str) -> dict[str, DataFrame]:
    """Write the answer sheet and dashboard datasets, and return the written dashboard datasets."""

    def publish(name: str, build: Callable[[ReportTotals], DataFrame]) -> DataFrame:
        return write_parquet(build(totals), output_dir, name)

    answers_task = partial(publish, "management_answers", answer_sheet)
    page_tasks = (
        partial(publish, f"dashboard/{name}", build) for name, build in DATASETS.items()
    )
    _, *datasets = run_concurrently(
        totals.days().sparkSession, [answers_task, *page_tasks]
    )
    return dict(zip(DATASETS, datasets, strict=True))


def _page_control_totals(published: Mapping[str, DataFrame]) -> DataFrame:
    pages = {
        "executive": published["executive_charts"].filter("dataset = 'months'"),
        **{
            p: published[p]
            for p in ("trends", "products", "customers", "team", "territory")
        },
        "budget": published["budget"]
        .filter("dataset = 'location'")
        .selectExpr("actual AS sales"),
    }
    return union_by_name(
        df.agg(
            F.lit(page).alias("page"),
            F.count("*").alias("members"),
            total("sales").alias("sales"),
        )
        for page, df in pages.items()
    )
