"""Full refresh pipeline: build eight tables and two reports from three CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.model.layouts import HEADERS, LAYOUTS, LINES, PRODUCTS, Layout
from ordermill.model.publish import CATEGORY, EXTENDED_PRICE, ORDER_TABLE, PRODUCT_TABLE
from ordermill.model.sales import write_free_form_marker
from ordermill.model.store import validate_columns
from ordermill.plans.fulfilment.lead_times import LEAD_TIME_REPORT, export_lead_times
from ordermill.plans.refresh.ingest import read_exports
from ordermill.plans.refresh.tables import (
    write_order_table,
    write_product_table,
    write_store_table,
)
from ordermill.plans.revenue.colors import TOP_COLOR_REPORT, export_top_colors
from ordermill.session import run_concurrently
from ordermill.sources.warehouse import Warehouse


def full_refresh(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    free_form_dates: bool = False,
) -> DataFrame:
    """Load the three CSV files into raw, typed and published tables and export two reports.

    Returns the row count and a control total read back from each of the ten outputs. Each layer is built
    from the previous persisted layer and fully overwritten, so a rerun recovers from any interruption.
    Nothing is published unless all three files load. With ``free_form_dates``, dates such as
    ``5 March 2024`` are parsed instead of rejected.
    """
    exports = read_exports(spark, csv_dir)
    for layout, export in exports.items():
        validate_columns(export, layout)
    warehouse = Warehouse(spark, output_dir)

    def load_table(layout: Layout) -> DataFrame:
        raw = warehouse.write(layout.raw_table, exports[layout])
        return write_store_table(
            warehouse, raw, layout.with_free_form_dates() if free_form_dates else layout
        )

    store_tables = dict(
        zip(
            LAYOUTS,
            run_concurrently(
                spark, (partial(load_table, layout) for layout in LAYOUTS)
            ),
        )
    )
    if free_form_dates:
        write_free_form_marker(warehouse)
    orders, products = run_concurrently(
        spark,
        [
            partial(
                write_order_table, warehouse, store_tables[LINES], store_tables[HEADERS]
            ),
            partial(write_product_table, warehouse, store_tables[PRODUCTS]),
        ],
    )
    summaries = [
        *(
            _summarize_output(layout.raw_table, warehouse.read(layout.raw_table))
            for layout in LAYOUTS
        ),
        *(
            _summarize_output(
                layout.store_table, store_tables[layout], layout.control_column
            )
            for layout in LAYOUTS
        ),
        export_reports(warehouse, orders, products),
    ]
    return reduce(DataFrame.unionByName, summaries)


def reports_from_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Export both reports from a warehouse's current published tables, including merged changes.

    Reads only the two published tables and fails if either is missing. Returns the rows of both reports.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    top_colors, lead_times = _run_report_exports(
        warehouse, warehouse.read(ORDER_TABLE), warehouse.read(PRODUCT_TABLE)
    )
    color_report = top_colors.select(
        F.lit(TOP_COLOR_REPORT).alias("report"), "*"
    ).withColumnRenamed("Color", "label")
    lead_time_report = lead_times.withColumn(
        "report", F.lit(LEAD_TIME_REPORT)
    ).withColumnRenamed(CATEGORY, "label")
    return color_report.unionByName(lead_time_report, allowMissingColumns=True)


def export_reports(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Export both reports from the published tables and return control totals for the tables and reports."""
    top_colors, lead_times = _run_report_exports(warehouse, orders, products)
    summaries = [
        _summarize_output(PRODUCT_TABLE, products, PRODUCTS.control_column),
        _summarize_output(ORDER_TABLE, orders, EXTENDED_PRICE),
        _summarize_output(TOP_COLOR_REPORT, top_colors, "revenue"),
        _summarize_output(LEAD_TIME_REPORT, lead_times, "average_lead_time"),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _run_report_exports(
    warehouse: Warehouse, orders: DataFrame, products: DataFrame
) -> list[DataFrame]:
    exporters = (export_top_colors, export_lead_times)
    return run_concurrently(
        warehouse.spark,
        (partial(exporter, warehouse, orders, products) for exporter in exporters),
    )


def _summarize_output(
    name: str, df: DataFrame, control_column: str | None = None
) -> DataFrame:
    control_total = (
        F.zeroifnull(F.sum(control_column)) if control_column else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        control_total.cast("double").alias("control_total"),
    )
