"""Product repricing scenarios and bundle recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, or_zero, safe_divide
from salesmart.operators.aggregates import sales_by
from salesmart.operators.joins import Dimension
from salesmart.operators.ranking import first_k_per_group, is_in_ranked_list, tail_k
from salesmart.session import materialize, store


def with_repricing_scenarios(products: DataFrame, margin_uplift: float) -> DataFrame:
    """Add the price or cost change that raises `margin` by `margin_uplift` at constant volume.

    `price_rise` and `cost_cut` are the two alternatives, as fractions. `extra_profit` is the
    additional profit from the price rise.
    """
    cost_ratio = money_ratio("cost", "sales")
    price_rise = safe_divide(F.lit(margin_uplift), cost_ratio - margin_uplift)
    return products.withColumns(
        {
            "target_margin": F.col("margin") + margin_uplift,
            "price_rise": price_rise,
            "cost_cut": safe_divide(F.lit(margin_uplift), cost_ratio),
            "extra_profit": F.col("sales") * price_rise,
        }
    )


def find_bundle_partners(
    orders: DataFrame, num_products: int, num_partners: int
) -> DataFrame:
    """Find the top co-purchased products for each of the `num_products` lowest sellers.

    Each purchase is only paired with low sellers bought by the same customer, so the fan-out is at
    most `num_products` rows per purchase, even for a customer who buys everything.
    """
    purchases = store(sales_by(orders, "product_id", "customer_id"))
    products = purchases.groupBy("product_id").agg(
        F.sum("sales").alias("sales"), F.count("*").alias("buyers")
    )
    low_sellers = materialize(
        tail_k(products, "sales", "product_id", num_products).drop("position")
    )
    is_low_seller = is_in_ranked_list("product_id", low_sellers)

    low_seller_ids = F.collect_list("product_id").alias("weak_ids")
    baskets = store(
        purchases.filter(is_low_seller).groupBy("customer_id").agg(low_seller_ids)
    )
    basket_dim = Dimension(baskets, "customer_id", purchases, spread_by="partner_id")
    candidates = purchases.filter(~is_low_seller).withColumnRenamed(
        "product_id", "partner_id"
    )
    co_purchases = (
        basket_dim.join(candidates, "weak_ids", how="inner")
        .select("partner_id", F.explode("weak_ids").alias("product_id"))
        .groupBy("product_id", "partner_id")
        .agg(F.count("*").alias("shared_customers"))
    )

    partner_sales = products.select(F.col("product_id").alias("partner_id"), "sales")
    sort_cols = (F.desc("shared_customers"), F.desc("sales"), "partner_id")
    top_partners = first_k_per_group(
        co_purchases.join(partner_sales, "partner_id"),
        ["product_id"],
        num_partners,
        *sort_cols,
    )
    return low_sellers.join(top_partners.drop("sales"), "product_id", "left").select(
        "product_id",
        F.coalesce("position", F.lit(1)).alias("position"),
        "sales",
        "buyers",
        "partner_id",
        or_zero("shared_customers").alias("shared_customers"),
    )
