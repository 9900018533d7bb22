"""Sales rankings, Pareto analysis and concentration measures."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import product_title
from salesmart.model import strict_model
from salesmart.operators import ranking
from salesmart.operators.aggregates import member_totals, sales_by
from salesmart.operators.joins import attach_attributes
from salesmart.slicing import NO_SLICERS, SlicedModel, Slicers


def yearly_shares_and_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dimension member's yearly sales share, sales rank and profit rank."""
    sales = strict_model(spark, data_dir).sales(product=["unit_cost"])
    members = member_totals(sales, ["sales", "profit"], within=["year"])
    partition_cols = ["dimension", "year"]
    ranked = ranking.pareto(members, ["member_id"], partition_cols)
    ranked = ranked.select(*members.columns, "share", "sales_rank")
    return ranking.rank_by(ranked, "profit", ["member_id"], partition_cols)


def sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per dimension, the member count covering 80% of sales and the top-1 and top-10 shares."""
    members = member_totals(strict_model(spark, data_dir).sales(), ["sales"])
    ranked = ranking.pareto(members, ["member_id"], ["dimension"])
    head_count = F.when(F.sum("sales") != 0, ranking.pareto_count())
    return ranked.groupBy("dimension").agg(
        F.count("*").alias("members"),
        head_count.alias("head_members"),
        (F.count("*") - head_count).alias("tail_members"),
        ranking.pareto_top_k_share(1).alias("top1_share"),
        ranking.pareto_top_k_share(10).alias("top10_share"),
    )


def product_pareto_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each state's product Pareto curve, with tied products sharing one point."""
    sales = strict_model(spark, data_dir).sales(location=["state_code"])
    products = sales_by(sales, "state_code", "product_id")
    curve = ranking.pareto_with_ties(products, ["product_id"], ["state_code"])
    return curve.withColumnRenamed("at_or_above", "products_at_or_above")


def dynamic_top_n_products(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each county's top-selling products for every top-N option, including ties."""
    model = SlicedModel(strict_model(spark, data_dir), slicers)
    products = sales_by(model.sales(location=["county"]), "county", "product_id")
    top_products = ranking.dynamic_top_n(products, ["county"])
    return attach_attributes(
        top_products, model.dimension("product"), "product_name"
    ).select(
        "top_n",
        "county",
        "product_id",
        "product_name",
        "sales",
        "sales_rank",
        product_title("top_n").alias("title"),
    )


def top_customer_share(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Compute the top 10 customers' share of sales per location, including ties.

    Concentration is measured across all customers, so the customer slicer is ignored.
    """
    model = SlicedModel(strict_model(spark, data_dir), replace(slicers, customers=None))
    customers = sales_by(model.sales(), "location_id", "customer_id")
    shares = ranking.top_k_share_with_ties(customers, 10, ["location_id"])
    return shares.withColumnsRenamed(
        {"members": "customers", "top_members": "top_customers"}
    )
