"""Annual revenue by product colour.

Colours are matched exactly. Lines with unknown products have a null colour and are grouped
separately from ``N/A``, the placeholder for known products with no colour.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import safe_divide
from ordermill.model.measures import order_year, revenue, sum_by_product_attributes
from ordermill.model.publish import EXTENDED_PRICE
from ordermill.model.sales import SalesData
from ordermill.operators.counted import weighted_count, left_join_weighted
from ordermill.sources.csv_files import write_csv
from ordermill.sources.warehouse import Warehouse

TOP_COLOR_REPORT = "colour_revenue"

_DISTINCT_COUNT_ERROR = 0.02


def compute_color_totals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum revenue and count lines and unpriced lines per year and colour; undated lines get a null year."""
    aggregations = {
        "revenue": revenue(),
        "line_count": weighted_count(),
        "unpriced_lines": weighted_count(F.isnull(EXTENDED_PRICE)),
    }
    return sum_by_product_attributes(
        orders, products, [order_year()], ["Color"], aggregations
    )


def color_rank(amount_col: str = "revenue") -> Column:
    """Rank colours within each year by descending ``amount_col``, breaking ties by colour, nulls last."""
    sort_order = F.desc_nulls_last(amount_col), F.asc_nulls_last("Color")
    return F.row_number().over(Window.partitionBy("year").orderBy(*sort_order))


def select_top_colors(totals: DataFrame) -> DataFrame:
    """Return each year's top-revenue colour from ``compute_color_totals`` output, sorted by year."""
    ranked = totals.where(F.isnotnull("year")).withColumn("place", color_rank())
    return ranked.where("place = 1").select("year", "Color", "revenue").orderBy("year")


def export_top_colors(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Overwrite the CSV report of each year's top colour, then read it back."""
    report = select_top_colors(compute_color_totals(orders, products))
    return write_csv(report, warehouse.path(TOP_COLOR_REPORT)).orderBy("year")


def compute_color_shares(totals: DataFrame) -> DataFrame:
    """Compute rank, share, gap to the top colour and year-over-year growth for dated colour totals."""
    current_revenue = F.col("revenue")
    previous_revenue = F.col("previous_revenue")
    year_window = Window.partitionBy("year")
    previous_year_window = (
        Window.partitionBy("Color").orderBy("year").rangeBetween(-1, -1)
    )
    metrics = alias_columns(
        revenue_rank=color_rank(),
        revenue_share=safe_divide(
            current_revenue, F.sum(current_revenue).over(year_window)
        ),
        gap_to_top=F.max(current_revenue).over(year_window) - current_revenue,
        previous_revenue=F.max(current_revenue).over(previous_year_window),
    )
    return (
        totals.where(F.isnotnull("year"))
        .select("year", "Color", "revenue", *metrics)
        .withColumn(
            "growth",
            F.when(
                previous_revenue > 0,
                safe_divide(current_revenue - previous_revenue, previous_revenue),
            ),
        )
    )


def estimate_color_reach(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers and orders (HyperLogLog++) per year and colour."""
    dated_orders = orders.where(F.isnotnull("OrderDate"))
    return (
        left_join_weighted(
            dated_orders, products.select("ProductID", "Color"), "ProductID"
        )
        .groupBy(order_year(), "Color")
        .agg(
            weighted_count().alias("line_count"),
            F.approx_count_distinct("CustomerID", _DISTINCT_COUNT_ERROR).alias(
                "customer_estimate"
            ),
            F.approx_count_distinct("SalesOrderID", _DISTINCT_COUNT_ERROR).alias(
                "order_estimate"
            ),
        )
    )


def revenue_by_year_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue for every year and colour, keeping lines with no year or no known product."""
    data = SalesData(spark, data_dir)
    return compute_color_totals(data.counted_orders("OrderDate"), data.products())


def top_color_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report and export the product colour that earned the most revenue in each year."""
    data = SalesData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return export_top_colors(
        warehouse, data.counted_orders("OrderDate"), data.products()
    )


def color_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all colours within each year, with their share, gap to the top colour and growth."""
    return compute_color_shares(revenue_by_year_color(spark, data_dir))


def approx_customers_by_year_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and order counts per year and colour."""
    data = SalesData(spark, data_dir)
    return estimate_color_reach(
        data.counted_orders("OrderDate", "CustomerID"), data.products()
    )
