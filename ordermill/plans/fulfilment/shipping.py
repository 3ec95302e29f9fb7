"""On-time shipping rates and the open order backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_start
from ordermill.functions.money import coalesce_money, safe_divide
from ordermill.model.layouts import HEADERS, LINES
from ordermill.model.measures import sum_by_order
from ordermill.model.publish import LEAD_TIME
from ordermill.model.sales import MONTH_ONLY, SalesData
from ordermill.operators.series import fill_date_gaps

_OUTCOMES = ("unshipped", "unmeasurable", "on_time", "late")


def summarize_shipping_outcomes(headers: DataFrame, target_days: int) -> DataFrame:
    """Count orders by shipping outcome per month and channel, from ``SalesData.current_headers`` rows.

    A shipped order is unmeasurable if its order date is month-only or later than its ship date.
    """
    outcome = (
        F.when(F.isnull("ShipDate"), "unshipped")
        .when(
            F.col(MONTH_ONLY) | (F.to_date("ShipDate") < F.to_date("OrderDate")),
            "unmeasurable",
        )
        .when(F.col(LEAD_TIME) <= target_days, "on_time")
        .otherwise("late")
    )
    return (
        headers.where(F.isnotnull("OrderDate"))
        .withColumn("outcome", outcome)
        .groupBy(month_start("OrderDate").alias("order_month"), "OnlineOrderFlag")
        .agg(
            F.count("*").alias("order_count"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
        )
        .withColumn(
            "on_time_rate",
            safe_divide(F.col("on_time"), F.col("on_time") + F.col("late")),
        )
    )


def compute_daily_backlog(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute daily placed and shipped order counts, plus end-of-day open orders and open revenue.

    Each order produces two events (placed and shipped), however long it stays open. Events are
    pre-aggregated by day, so the running total processes only one row per calendar day.
    """
    orders = (
        sum_by_order(lines, headers)
        .selectExpr(
            "to_date(OrderDate) AS placed_on",
            "to_date(ShipDate) AS shipped_on",
            "revenue",
        )
        .where("placed_on <= coalesce(shipped_on, placed_on)")
    )
    events = orders.selectExpr(
        "stack(2, placed_on, 1, 0, revenue, shipped_on, 0, 1, -revenue)"
        " AS (calendar_day, placed_orders, shipped_orders, revenue)"
    )
    count_columns = ["placed_orders", "shipped_orders"]
    daily = events.groupBy("calendar_day").agg(
        *(F.sum(name).alias(name) for name in (*count_columns, "revenue"))
    )
    last_order_day = F.max(F.when(F.col("placed_orders") > 0, F.col("calendar_day")))
    cumulative_window = Window.orderBy("calendar_day")
    return (
        fill_date_gaps(daily, [], "calendar_day", last=last_order_day)
        .fillna(0, count_columns)
        .select(
            "calendar_day",
            *count_columns,
            F.sum(F.col("placed_orders") - F.col("shipped_orders"))
            .over(cumulative_window)
            .alias("open_orders"),
            coalesce_money(F.sum("revenue").over(cumulative_window)).alias(
                "open_revenue"
            ),
        )
    )


def on_time_shipping(
    spark: SparkSession, data_dir: str, target_days: int = 5
) -> DataFrame:
    """Report per month and channel how many orders shipped within ``target_days`` business days."""
    return summarize_shipping_outcomes(
        SalesData(spark, data_dir).current_headers(), target_days
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and revenue of orders placed but not yet shipped."""
    data = SalesData(spark, data_dir)
    return compute_daily_backlog(data.current(LINES), data.current(HEADERS))
