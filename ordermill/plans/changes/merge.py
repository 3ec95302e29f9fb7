"""Incremental updates to the published tables from change feeds.

For each key, the change with the highest ``ChangeID`` takes precedence. Each published table keeps a
log of received changes, including deletes, so feeds can arrive out of order, span any number of
batches, or be replayed; only new changes trigger a rewrite. Republishing a table resets its
change log.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import month_start
from ordermill.functions.money import sum_money
from ordermill.model.layouts import HEADERS, LINES, PRODUCTS
from ordermill.model.publish import (
    EXTENDED_PRICE,
    ORDER_TABLE,
    PRODUCT_TABLE,
    fill_missing_product_attributes,
    join_orders,
)
from ordermill.model.sales import SalesData
from ordermill.operators.joins import skew_join
from ordermill.operators.key_set import KeySet
from ordermill.operators.merge import ChangeLog, align_to_table_schema, replace_keys
from ordermill.operators.versions import apply_changes
from ordermill.plans.refresh.full import export_reports
from ordermill.plans.refresh.tables import (
    YEAR_MULTIPLIER,
    write_order_table,
    write_product_table,
)
from ordermill.session import run_concurrently
from ordermill.sources.scratch import (
    materialize,
    materialize_concurrently,
    short_lived_steps,
)
from ordermill.sources.warehouse import Warehouse


def merge_product_changes(
    warehouse: Warehouse, products: DataFrame, changes: DataFrame
) -> None:
    """Merge typed changes into the product table that was published from the typed ``products``.

    Adds a ``ChangeID`` column identifying the change that produced each row, or null for unchanged rows.
    """
    log = ChangeLog(warehouse, PRODUCT_TABLE, PRODUCTS.change_feed, PRODUCTS.key)
    changed_keys = KeySet(log.add(changes), PRODUCTS.key)
    base_products = products.withColumn("ChangeID", F.lit(None).cast("long"))

    def build_products(df: DataFrame, logged_changes: DataFrame) -> DataFrame:
        return fill_missing_product_attributes(
            apply_changes(df, logged_changes, PRODUCTS.key)
        )

    upserts = build_products(base_products.limit(0), changed_keys.select(log.rows()))
    replace_keys(
        warehouse,
        PRODUCT_TABLE,
        changed_keys,
        upserts,
        lambda: build_products(base_products, log.rows()),
    )
    log.mark_applied()


def merge_order_changes(
    warehouse: Warehouse,
    lines: DataFrame,
    headers: DataFrame,
    line_changes: DataFrame,
    header_changes: DataFrame,
) -> None:
    """Merge typed changes into the order table that was published from ``lines`` and ``headers``.

    Only affected orders are republished: those with a changed header, and those that a changed
    line has ever belonged to.
    """
    logs = _get_order_change_logs(warehouse)
    append_tasks = (
        partial(log.add, changes)
        for log, changes in zip(logs, (line_changes, header_changes))
    )
    changed_lines, changed_headers = run_concurrently(warehouse.spark, append_tasks)

    all_versions = lines.unionByName(logs[0].rows(), allowMissingColumns=True)
    parent_order_ids = (
        KeySet(changed_lines, LINES.key).select(all_versions).select(HEADERS.key)
    )
    republish_orders(
        warehouse,
        lines,
        headers,
        KeySet(
            parent_order_ids.union(changed_headers.select(HEADERS.key)), HEADERS.key
        ),
    )
    for log in logs:
        log.mark_applied()


def republish_orders(
    warehouse: Warehouse, lines: DataFrame, headers: DataFrame, order_keys: KeySet
) -> None:
    """Republish the given orders from the typed sources and all changes logged for the order table."""
    line_log, header_log = _get_order_change_logs(warehouse)

    def rebuild() -> DataFrame:
        return join_orders(line_log.apply_to(lines), header_log.apply_to(headers))

    updated_sources = materialize_concurrently(
        line_log.apply_to(lines, order_keys), header_log.apply_to(headers, order_keys)
    )
    replace_keys(
        warehouse, ORDER_TABLE, order_keys, join_orders(*updated_sources), rebuild
    )


def reload_year(
    warehouse: Warehouse, lines: DataFrame, headers: DataFrame, year: int
) -> None:
    """Reload one year of the published order table from typed sources, overwriting only that year's partitions."""
    year_headers = headers.where(F.year("OrderDate") == year)
    year_lines = KeySet(year_headers, HEADERS.key).select(lines)
    reloaded = materialize(
        align_to_table_schema(
            warehouse, ORDER_TABLE, join_orders(year_lines, year_headers, skew_join)
        )
    )
    reloaded_partitions = reloaded.agg(
        F.collect_set(F.expr(warehouse.partitioning(ORDER_TABLE).expression))
    ).first()[0]
    all_partitions = {
        *reloaded_partitions,
        *warehouse.partitions(ORDER_TABLE),
        *warehouse.interrupted_partitions(ORDER_TABLE),
    }
    warehouse.replace_partitions(
        ORDER_TABLE,
        reloaded,
        [
            partition
            for partition in all_partitions
            if partition % YEAR_MULTIPLIER == year
        ],
    )


def upsert_publish_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the product change feed into the published product table, creating the table if it is missing."""
    data = SalesData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(PRODUCT_TABLE):
        write_product_table(warehouse, data.stored(PRODUCTS))
    with short_lived_steps(spark):
        merge_product_changes(warehouse, data.stored(PRODUCTS), data.changes(PRODUCTS))
    return warehouse.read(PRODUCT_TABLE)


def merge_publish_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the header and line change feeds into the published order table, creating the table if it is missing."""
    data = SalesData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(ORDER_TABLE):
        write_order_table(warehouse, data.stored(LINES), data.stored(HEADERS))
    with short_lived_steps(spark):
        merge_order_changes(
            warehouse,
            data.stored(LINES),
            data.stored(HEADERS),
            data.changes(LINES),
            data.changes(HEADERS),
        )
    return warehouse.read(ORDER_TABLE)


def incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all three change feeds into the published tables, and re-export both reports.

    Returns a row count and a control total for each of the four outputs, as the full refresh does.
    """
    warehouse = Warehouse(spark, output_dir)
    merge_jobs = (merge_publish_orders, upsert_publish_product)
    orders, products = run_concurrently(
        spark, (partial(job, spark, data_dir, warehouse.root) for job in merge_jobs)
    )
    return export_reports(warehouse, orders, products)


def reload_order_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Reload one order year from corrected sources, and report the table's totals by month."""
    data = SalesData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(ORDER_TABLE):
        write_order_table(warehouse, data.stored(LINES), data.stored(HEADERS))
    with short_lived_steps(spark):
        reload_year(warehouse, data.corrected(LINES), data.corrected(HEADERS), year)
    return (
        warehouse.read(ORDER_TABLE)
        .groupBy(month_start("OrderDate").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(HEADERS.key).alias("order_count"),
            sum_money(EXTENDED_PRICE).alias("revenue"),
        )
    )


def _get_order_change_logs(warehouse: Warehouse) -> list[ChangeLog]:
    return [
        ChangeLog(warehouse, ORDER_TABLE, layout.change_feed, layout.key)
        for layout in (LINES, HEADERS)
    ]
