"""List-price-to-margin waterfall and year-over-year price-volume bridge."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import coalesce_money, safe_divide, sum_money
from ordermill.model.measures import order_year, revenue, sum_by_product_attributes
from ordermill.model.publish import CATEGORY, EXTENDED_PRICE
from ordermill.model.sales import SalesData
from ordermill.operators.counted import (
    weighted_count,
    with_row_weight,
    left_join_weighted,
    weighted_sum,
)


def compute_margin_waterfall(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute list value, price gap, discount, revenue, cost and margin per year, category and channel.

    Only lines with a unit price, discount, list price and standard cost are summed, so the steps reconcile.
    """
    is_priced = F.isnotnull(EXTENDED_PRICE)
    quantity = F.col("OrderQty")
    per_product = (
        with_row_weight(orders)
        .groupBy("ProductID", order_year(), "OnlineOrderFlag")
        .agg(
            weighted_count().alias("lines"),
            weighted_count(is_priced).alias("priced_lines"),
            weighted_sum(F.when(is_priced, quantity)).alias("units"),
            weighted_sum(
                F.when(is_priced, quantity * F.col("UnitPriceDiscount"))
            ).alias("discounts"),
            weighted_sum(EXTENDED_PRICE).alias("sales"),
        )
    )
    prices = products.select("ProductID", CATEGORY, "ListPrice", "StandardCost")
    has_price_and_cost = F.isnotnull("ListPrice") & F.isnotnull("StandardCost")
    units = F.col("units")
    amounts = {
        "list_value": units * F.col("ListPrice"),
        "discount_value": F.col("discounts"),
        "revenue": F.col("sales"),
        "cost": units * F.col("StandardCost"),
    }
    totals = (
        left_join_weighted(per_product, prices, "ProductID")
        .groupBy("year", CATEGORY, "OnlineOrderFlag")
        .agg(
            weighted_sum("lines").alias("lines"),
            weighted_sum(
                F.when(has_price_and_cost, F.col("priced_lines")).otherwise(0)
            ).alias("complete_lines"),
            *(
                coalesce_money(weighted_sum(F.when(has_price_and_cost, value))).alias(
                    name
                )
                for name, value in amounts.items()
            ),
        )
    )
    return totals.selectExpr(
        "year",
        CATEGORY,
        "OnlineOrderFlag",
        "complete_lines",
        "lines - complete_lines AS skipped_lines",
        "list_value",
        "list_value - discount_value - revenue AS price_gap",
        "discount_value",
        "revenue",
        "cost",
        "revenue - cost AS margin",
    ).withColumn("margin_rate", safe_divide(F.col("margin"), F.col("revenue")))


def compute_sales_bridge(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into four additive effects.

    For a product sold in both years, the volume effect is the change in units at the previous year's
    mean price, and the price effect is the remainder. Other products count as new or lost.
    Returns and unpriced lines are excluded.
    """
    sales = orders.where(
        f"OrderDate IS NOT NULL AND OrderQty > 0 AND {EXTENDED_PRICE} IS NOT NULL"
    )
    aggregations = {"units": weighted_sum("OrderQty"), "revenue": revenue()}
    yearly = sum_by_product_attributes(
        sales, products, [order_year()], [CATEGORY, "ProductID"], aggregations
    )
    year_over_year = (
        yearly.selectExpr(
            CATEGORY,
            "ProductID",
            "stack(2, year, NULL, NULL, units, revenue, year + 1, units, revenue, NULL, NULL)"
            " AS (year, old_units, old_revenue, units, revenue)",
        )
        .groupBy("year", CATEGORY, "ProductID")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("old_units", "old_revenue", "units", "revenue")
            )
        )
    )

    previous_revenue = F.col("old_revenue")
    current_revenue = F.col("revenue")
    units = F.col("units")
    previous_price = safe_divide(previous_revenue, F.col("old_units"))
    effects = {
        "previous_revenue": sum_money(previous_revenue),
        "revenue": sum_money(current_revenue),
        "volume_effect": F.zeroifnull(
            F.sum((units - F.col("old_units")) * previous_price)
        ),
        "price_effect": F.zeroifnull(F.sum(current_revenue - units * previous_price)),
        "new_effect": sum_money(F.when(previous_revenue.isNull(), current_revenue)),
        "lost_effect": sum_money(F.when(current_revenue.isNull(), -previous_revenue)),
    }
    per_category = year_over_year.groupBy("year", CATEGORY).agg(
        *alias_columns(
            **effects,
            old_products=F.count(previous_revenue),
            products=F.count(current_revenue),
        )
    )
    year_window = Window.partitionBy("year")
    min_product_count = F.least(
        F.sum("old_products").over(year_window), F.sum("products").over(year_window)
    )
    comparable_years = per_category.withColumn(
        "both_years_sold", min_product_count > 0
    ).where("both_years_sold")
    return comparable_years.select("year", CATEGORY, *effects)


def price_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the waterfall from list price through discount to gross margin, by year, category and channel."""
    data = SalesData(spark, data_dir)
    return compute_margin_waterfall(
        data.counted_orders("OrderDate", "OnlineOrderFlag"), data.products()
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into price, volume, new-product and lost-product effects."""
    data = SalesData(spark, data_dir)
    return compute_sales_bridge(data.counted_orders("OrderDate"), data.products())
