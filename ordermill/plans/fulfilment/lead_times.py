"""Lead times in business days from order to shipment, by product category.

Every line counts once, regardless of quantity. Zero and negative lead times are included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.model.measures import (
    average_lead_time,
    lead_time_sums,
    sum_by_product_attributes,
)
from ordermill.model.publish import CATEGORY, LEAD_TIME
from ordermill.model.sales import SalesData
from ordermill.operators.counted import ROW_WEIGHT, weighted_count
from ordermill.operators.quantiles import histogram_quantiles
from ordermill.sources.csv_files import write_csv
from ordermill.sources.warehouse import Warehouse

LEAD_TIME_REPORT = "average_lead"


def compute_average_lead_times(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean lead time per category, sorted by category with nulls last."""
    sums = sum_by_product_attributes(orders, products, [], [CATEGORY], lead_time_sums())
    return sums.select(CATEGORY, average_lead_time()).orderBy(
        F.asc_nulls_last(CATEGORY)
    )


def export_lead_times(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Overwrite the CSV report of mean lead times, then read it back and return it."""
    exported = write_csv(
        compute_average_lead_times(orders, products), warehouse.path(LEAD_TIME_REPORT)
    )
    return exported.orderBy(F.asc_nulls_last(CATEGORY))


def compute_lead_time_distribution(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact lead time percentiles, min and max per category and channel from a histogram of whole days."""
    group_keys = [CATEGORY, "OnlineOrderFlag"]
    histogram = sum_by_product_attributes(
        orders,
        products,
        ["OnlineOrderFlag", LEAD_TIME],
        [CATEGORY],
        {"lines": weighted_count()},
    ).withColumnRenamed("lines", ROW_WEIGHT)
    percentiles = {
        "min_days": 0,
        "p50_days": 50,
        "p90_days": 90,
        "p99_days": 99,
        "max_days": 100,
    }
    counts = alias_columns(
        line_count=weighted_count(),
        measured_lines=weighted_count(F.isnotnull(LEAD_TIME)),
    )
    return histogram_quantiles(
        histogram, group_keys, LEAD_TIME, percentiles, also=counts
    )


def lead_time_by_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report and export the average lead time in business days for each product category."""
    data = SalesData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return export_lead_times(warehouse, data.counted_orders(LEAD_TIME), data.products())


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail lead times by category and channel, to show variation that the mean hides."""
    data = SalesData(spark, data_dir)
    return compute_lead_time_distribution(
        data.counted_orders("OnlineOrderFlag", LEAD_TIME), data.products()
    )
