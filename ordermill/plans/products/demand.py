"""ABC classification of products and review of stock thresholds against demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import safe_divide, sum_money
from ordermill.model.layouts import LINES, PRODUCTS
from ordermill.model.publish import EXTENDED_PRICE, with_extended_price
from ordermill.model.sales import SalesData
from ordermill.operators.joins import lookup_join
from ordermill.operators.running import scan_groups

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95
PEAK_DAYS = 28


def assign_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank the products on typed lines by revenue and classify each by the cumulative share above it.

    Shares are based on positive revenue only. The ranking is distributed across tasks.
    """
    product_revenue = (
        with_extended_price(lines)
        .groupBy("ProductID")
        .agg(sum_money(EXTENDED_PRICE).alias("revenue"))
    )
    ranked = scan_groups(
        product_revenue.withColumns(
            {"products": F.lit(1), "gain": F.greatest("revenue", F.lit(0))}
        ),
        keys=[],
        order=[F.desc("revenue"), "ProductID"],
        sums=["products", "gain"],
    )
    preceding_revenue = F.col("gain_before")
    total_revenue = F.col("gain_total")
    abc_class = (
        F.when(F.col("revenue") <= 0, "C")
        .when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "ProductID",
        "revenue",
        (F.col("products_before") + 1).alias("revenue_rank"),
        safe_divide(preceding_revenue + F.col("gain"), total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def review_stock_levels(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return total and peak demand for each product row, and which stock threshold the peak exceeds.

    Returns aren't netted. Demand is pre-aggregated to at most one row per product and day.
    """
    daily_demand = (
        orders.where("OrderDate IS NOT NULL AND OrderQty > 0")
        .groupBy("ProductID", F.to_date("OrderDate").alias("day"))
        .agg(F.sum("OrderQty").alias("units"))
    )
    trailing_window = (
        Window.partitionBy("ProductID")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - PEAK_DAYS, 0)
    )
    demand = (
        daily_demand.withColumn("recent", F.sum("units").over(trailing_window))
        .groupBy("ProductID")
        .agg(
            *alias_columns(
                units=F.sum("units"),
                peak_units=F.max("recent"),
                last_order_day=F.max("day"),
            )
        )
    )
    status = (
        F.when(F.isnull("last_order_day"), "unsold")
        .when(F.col("peak_units") > F.col("SafetyStockLevel"), "over_safety_stock")
        .when(F.col("peak_units") > F.col("ReorderPoint"), "over_reorder_point")
        .otherwise("covered")
    )
    thresholds = products.select("ProductID", "ReorderPoint", "SafetyStockLevel")
    product_demand = lookup_join(thresholds, demand, "ProductID").fillna(
        0, ["units", "peak_units"]
    )
    return product_demand.withColumn("status", status)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by revenue and classify them as A, B or C by cumulative share."""
    return assign_abc_classes(SalesData(spark, data_dir).stored(LINES))


def reorder_point_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's peak four-week demand with its reorder point and safety stock."""
    data = SalesData(spark, data_dir)
    return review_stock_levels(data.current_orders(), data.stored(PRODUCTS))
