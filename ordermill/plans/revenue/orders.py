"""Order and salesperson metrics, based on the current version of each line and header."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import (
    MONEY,
    coalesce_money,
    prorate,
    safe_divide,
    sum_money,
)
from ordermill.model.layouts import HEADERS, LINES
from ordermill.model.measures import order_year, sum_by_order
from ordermill.model.publish import (
    LEAD_TIME,
    EXTENDED_PRICE,
    with_lead_time,
    with_extended_price,
)
from ordermill.model.sales import SalesData
from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import materialize


def compute_order_totals(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row of totals per order that has lines, counting its freight once."""
    aggregations = {
        "line_count": F.count("*"),
        "unpriced_lines": F.count_if(F.isnull(EXTENDED_PRICE)),
        "product_count": F.count_distinct("ProductID"),
        "units": F.sum("OrderQty"),
    }
    return sum_by_order(lines, with_lead_time(headers), **aggregations).select(
        "SalesOrderID",
        "CustomerID",
        "OrderDate",
        LEAD_TIME,
        *aggregations,
        "revenue",
        F.col("Freight").alias("freight"),
        (F.col("revenue") + coalesce_money("Freight")).alias("order_total"),
    )


def allocate_freight(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Allocate each order's freight across its lines so the shares sum exactly to the total.

    Lines are weighted by positive extended price, or equally if no price is positive. Shares are
    truncated to four decimal places, and the remainder goes to the highest-weight line (lowest ID on
    ties). Order totals are aggregated and joined back, because a window would put a huge order in one task.
    """
    shares = materialize(_compute_base_freight_shares(lines, headers))
    is_max_weight = F.col("is_heaviest")
    share = F.col("allocated_freight")
    adjusted_lines = shares.groupBy("SalesOrderID", "TotalOrderFreight").agg(
        *(
            F.max(F.when(is_max_weight, F.col(name))).alias(name)
            for name in (LINES.key, "ProductID")
        ),
        (F.col("TotalOrderFreight") - sum_money(F.when(~is_max_weight, share)))
        .cast(MONEY)
        .alias("allocated_freight"),
    )
    return shares.where(~is_max_weight).drop("is_heaviest").unionByName(adjusted_lines)


def rank_salespeople(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute orders, customers, revenue, discounts and rank per year and salesperson; ties share a rank."""
    discount = F.when(
        F.isnotnull(EXTENDED_PRICE), F.col("OrderQty") * F.col("UnitPriceDiscount")
    )
    totals = (
        sum_by_order(lines, headers, discount_value=F.sum(discount))
        .where(F.isnotnull("OrderDate") & F.isnotnull("SalesPersonID"))
        .groupBy(order_year(), "SalesPersonID")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("CustomerID").alias("customer_count"),
            sum_money("revenue").alias("revenue"),
            sum_money("discount_value").alias("discount_value"),
        )
    )
    discount_value = F.col("discount_value")
    return totals.select(
        "*",
        safe_divide(discount_value, F.col("revenue") + discount_value).alias(
            "discount_rate"
        ),
        F.rank()
        .over(Window.partitionBy("year").orderBy(F.desc("revenue")))
        .alias("revenue_rank"),
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to order level, counting freight once per order rather than once per line."""
    data = SalesData(spark, data_dir)
    return compute_order_totals(data.current(LINES), data.current(HEADERS))


def freight_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate each order's freight across its lines by value, so that it can be summed by product."""
    data = SalesData(spark, data_dir)
    return allocate_freight(data.current(LINES), data.current(HEADERS))


def salesperson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople within each year by revenue, with their orders, customers and discounts."""
    data = SalesData(spark, data_dir)
    return rank_salespeople(data.current(LINES), data.current(HEADERS))


def _compute_base_freight_shares(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Prorate freight without assigning the remainder, and flag each order's highest-weight line."""
    order_key = "SalesOrderID"
    freight = F.col("TotalOrderFreight")
    weight = F.col("weight")
    weighted_lines = materialize(
        with_extended_price(lines).select(
            LINES.key,
            order_key,
            "ProductID",
            F.greatest(EXTENDED_PRICE, F.lit(0)).alias("weight"),
        )
    )
    max_weight_line_id = F.min_by(LINES.key, F.struct(-weight, LINES.key))
    per_order = (
        weighted_lines.groupBy(order_key)
        .agg(
            *alias_columns(
                lines=F.count("*"),
                order_weight=F.sum(weight),
                heaviest=max_weight_line_id,
            )
        )
        .join(
            headers.select(order_key, F.col("Freight").alias("TotalOrderFreight")),
            order_key,
            "left",
        )
    )
    weighted_share = F.when(
        F.col("order_weight") > 0, prorate(freight, weight, F.col("order_weight"))
    )
    return skew_join(weighted_lines, per_order, order_key).select(
        LINES.key,
        order_key,
        "ProductID",
        freight,
        weighted_share.otherwise(prorate(freight, F.lit(1), F.col("lines"))).alias(
            "allocated_freight"
        ),
        (F.col(LINES.key) == F.col("heaviest")).alias("is_heaviest"),
    )
