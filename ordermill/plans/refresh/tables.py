"""Jobs that each overwrite one table in the store or publish layer."""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ordermill.model.layouts import HEADERS, LINES, PRODUCTS, Layout
from ordermill.model.publish import (
    ORDER_TABLE,
    PRODUCT_TABLE,
    fill_missing_product_attributes,
    join_orders,
)
from ordermill.model.sales import SalesData
from ordermill.model.store import LOAD_ERROR_MESSAGE, validate_rows, cast_to_layout
from ordermill.operators.key_ranges import (
    build_range_partitioning,
    join_by_ranges,
    subpartition_ranges,
)
from ordermill.sources.warehouse import BY_BATCH, Partitioning, Warehouse

DEDUPLICATED_ORDER_TABLE = "publish_orders_deduplicated"
# An order table's partition value is the key range number followed by the four-digit year.
YEAR_MULTIPLIER = 10_000


def write_store_table(
    warehouse: Warehouse, raw_df: DataFrame, layout: Layout
) -> DataFrame:
    """Strictly cast raw rows and overwrite the store table; a rejected load leaves it unchanged."""
    try:
        return warehouse.write(
            layout.store_table,
            cast_to_layout(raw_df, layout, strict=True),
            partitioning=BY_BATCH,
        )
    except (PySparkException, Py4JJavaError) as exc:
        # Collecting sample invalid rows takes a second pass, so only do it for a rejected load.
        if LOAD_ERROR_MESSAGE in str(exc):
            validate_rows(raw_df, layout)
        raise


def write_product_table(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Publish typed products, range-partitioned by product ID."""
    partitioning = build_range_partitioning(products, PRODUCTS.key, "product_range")
    return warehouse.write(
        PRODUCT_TABLE,
        fill_missing_product_attributes(products),
        partitioning=partitioning,
    )


def write_order_table(
    warehouse: Warehouse, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Join typed lines to their headers and publish the order-line table."""
    partitioning = order_partitioning(lines)
    orders = join_orders(lines, headers, partial(join_by_ranges, ranges=partitioning))
    return warehouse.write(
        ORDER_TABLE, orders, partitioning=partitioning, arranged=True
    )


def order_partitioning(lines: DataFrame) -> Partitioning:
    """Partition by order ID range (for merges) and order year (for reloads). Undated lines use year 0."""
    ranges = build_range_partitioning(lines, HEADERS.key, "order_range_year")
    return subpartition_ranges(
        ranges,
        f"pmod(coalesce(year(OrderDate), 0), {YEAR_MULTIPLIER})",
        YEAR_MULTIPLIER,
    )


def store_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the product master to its schema and overwrite ``store_products``, keeping unknown columns."""
    raw_df = SalesData(spark, data_dir).table(PRODUCTS.name)
    return write_store_table(Warehouse(spark, output_dir), raw_df, PRODUCTS)


def store_order_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast order headers, parsing mixed date formats, and overwrite ``store_sales_order_header``."""
    raw_df = SalesData(spark, data_dir).table(HEADERS.name)
    return write_store_table(Warehouse(spark, output_dir), raw_df, HEADERS)


def store_order_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast order lines to their schema and overwrite ``store_sales_order_detail``."""
    raw_df = SalesData(spark, data_dir).table(LINES.name)
    return write_store_table(Warehouse(spark, output_dir), raw_df, LINES)


def publish_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the product dimension, with missing colours and categories filled."""
    return write_product_table(
        Warehouse(spark, output_dir), SalesData(spark, data_dir).stored(PRODUCTS)
    )


def publish_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each order line with its header, business-day lead time and extended price."""
    data = SalesData(spark, data_dir)
    return write_order_table(
        Warehouse(spark, output_dir), data.stored(LINES), data.stored(HEADERS)
    )


def publish_orders_deduplicated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the latest version of each line and header, so duplicates cannot inflate totals."""
    orders = SalesData(spark, data_dir).current_orders()
    return Warehouse(spark, output_dir).write(DEDUPLICATED_ORDER_TABLE, orders)
