"""Consolidate branch shop deliveries with the main tables and publish the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.model.deliveries import (
    DELIVERIES_TABLE,
    QUARANTINE_TABLE,
    validate_files,
    delivery_table_name,
    find_file_errors,
    find_record_errors,
    sound_records,
)
from ordermill.model.layouts import HEADERS, LAYOUTS, LINES, PRODUCTS
from ordermill.model.publish import CATEGORY, LEAD_TIME, EXTENDED_PRICE
from ordermill.model.sales import SalesData
from ordermill.operators.joins import fan_out_join
from ordermill.plans.refresh.full import export_reports
from ordermill.plans.refresh.tables import write_order_table, write_product_table
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by file name and content hash, keeping the lowest ``FileID``."""
    min_file_ids = deliveries.groupBy("FileName", F.sha2("FileText", 256)).agg(
        F.min("FileID").alias("FileID")
    )
    return deliveries.join(
        materialize(min_file_ids.select("FileID")), "FileID", "left_semi"
    )


def consolidate_branch_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the main tables and the branch shops' files as one set of tables, and export both reports.

    Re-sent files are deduplicated, and invalid files and records are quarantined. Returns each
    published line with its source ``FileID``, if any, and its product's colour and category.
    """
    data = SalesData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    files = validate_files(deduplicate_deliveries(data.table(DELIVERIES_TABLE)))
    tables = {
        delivery_table_name(layout): sound_records(files, layout) for layout in LAYOUTS
    }
    tables[QUARANTINE_TABLE] = find_record_errors(files).unionByName(
        find_file_errors(files)
    )
    written_tables = run_concurrently(
        spark, (partial(warehouse.write, *table) for table in tables.items())
    )
    combined = {
        layout: data.stored(layout).unionByName(delivery_df, allowMissingColumns=True)
        for layout, delivery_df in zip(LAYOUTS, written_tables)
    }
    publish_tasks = [
        partial(
            write_order_table,
            warehouse,
            combined[LINES],
            combined[HEADERS].drop("FileID"),
        ),
        partial(write_product_table, warehouse, combined[PRODUCTS].drop("FileID")),
    ]
    orders, products = run_concurrently(spark, publish_tasks)
    export_reports(warehouse, orders, products)
    return fan_out_join(
        orders, products.select("ProductID", "Color", CATEGORY), "ProductID"
    ).select(
        *(LINES.key, HEADERS.key, "FileID", "ProductID", "Color", CATEGORY),
        *("CustomerID", "OrderDate", "OrderQty", LEAD_TIME, EXTENDED_PRICE),
    )
