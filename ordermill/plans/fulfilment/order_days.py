"""Impute the day for order dates that were exported with month precision only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import business_days_between, month_start
from ordermill.model.publish import LEAD_TIME
from ordermill.model.sales import MONTH_ONLY, SalesData
from ordermill.operators.asof import asof_join


def impute_order_days(headers: DataFrame) -> DataFrame:
    """Compute ``estimated_day`` and the resulting lead time for month-only ``current_headers`` rows.

    Order IDs are sequential, so the day is forward-filled from the nearest lower ID with a full date
    in the same month, defaulting to the 1st. The estimate is capped at the ship date, but never
    falls before the start of the order month.
    """
    dated_orders = headers.where(F.isnotnull("OrderDate")).withColumn(
        "order_month", month_start("OrderDate")
    )
    month_only_orders = dated_orders.where(MONTH_ONLY).select(
        "SalesOrderID", "order_month", "ShipDate", LEAD_TIME
    )
    full_date_orders = dated_orders.where(~F.col(MONTH_ONLY)).select(
        "SalesOrderID", "order_month", F.to_date("OrderDate").alias("neighbor_day")
    )
    estimated_day = F.greatest(
        "order_month",
        F.least(F.coalesce("neighbor_day", "order_month"), F.to_date("ShipDate")),
    )
    return (
        asof_join(month_only_orders, full_date_orders, ["order_month"], "SalesOrderID")
        .withColumn("estimated_day", estimated_day)
        .withColumn(
            "estimated_lead_time",
            business_days_between(F.col("estimated_day"), F.col("ShipDate")),
        )
        .drop("ShipDate", "neighbor_day")
    )


def estimate_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the order day and adjusted lead time of each order with a month-only date."""
    return impute_order_days(SalesData(spark, data_dir).current_headers())
