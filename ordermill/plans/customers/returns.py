"""Match product returns to their original sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import business_days_between
from ordermill.functions.money import MONEY_TOTAL
from ordermill.model.layouts import LINES
from ordermill.model.sales import SalesData
from ordermill.operators.asof import asof_join
from ordermill.operators.joins import skew_join
from ordermill.operators.ranking import top_n_per_group
from ordermill.sources.scratch import materialize


def match_returns(orders: DataFrame) -> DataFrame:
    """Match each negative-quantity line to the customer's latest strictly earlier purchase of that product.

    Ties are broken by the highest line ID, and several returns may match one sale.
    Purchases are filtered to customer-product pairs with a return before the as-of join.
    """
    join_keys = ["CustomerID", "ProductID"]
    net_price = (F.col("UnitPrice") - F.col("UnitPriceDiscount")).alias("net_price")
    lines = materialize(
        orders.select(LINES.key, *join_keys, "OrderQty", "OrderDate", net_price)
    )
    returns = lines.where("OrderQty < 0").drop("net_price")
    purchases = lines.where("OrderQty > 0 AND OrderDate IS NOT NULL")
    candidates = skew_join(
        purchases,
        materialize(returns.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    sales = top_n_per_group(
        candidates, [*join_keys, "OrderDate"], [F.desc(LINES.key)]
    ).select(
        *join_keys,
        "OrderDate",
        F.col(LINES.key).alias("sale_line_id"),
        F.col("net_price").cast(MONEY_TOTAL).alias("sale_net_price"),
        F.col("OrderDate").alias("sold_at"),
    )
    return (
        asof_join(returns, sales, join_keys, "OrderDate", strict=True)
        .withColumn(
            "business_days", business_days_between(F.col("sold_at"), F.col("OrderDate"))
        )
        .drop("OrderDate", "sold_at")
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the same customer's latest earlier purchase of that product."""
    return match_returns(SalesData(spark, data_dir).current_orders())
