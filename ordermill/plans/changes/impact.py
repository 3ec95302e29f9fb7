"""Impact of corrections on the published order lines and the colour revenue report.

Both jobs recompute only the potentially affected lines, before and after the corrections, and take
the difference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import column, alias_columns
from ordermill.functions.money import coalesce_money, sum_money
from ordermill.model.layouts import HEADERS, LINES, PRODUCTS
from ordermill.model.measures import order_year, revenue
from ordermill.model.publish import (
    EXTENDED_PRICE,
    join_orders_weighted,
    fill_missing_product_attributes,
)
from ordermill.model.sales import SalesData
from ordermill.operators.counted import (
    ROW_WEIGHT,
    weighted_count,
    with_row_weight,
    left_join_weighted,
    weighted_sum,
)
from ordermill.operators.joins import fan_out_join
from ordermill.operators.key_set import KeySet
from ordermill.operators.versions import apply_changes
from ordermill.plans.revenue.colors import color_rank
from ordermill.sources import files
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse

BASELINE_TABLE = "revenue_by_year_product"
RESTATED_TABLE = "revenue_by_year_color"

_AUDIT_COLUMNS = ("ModifiedDate", "ModifiedDate_header")


def get_affected_lines(
    data: SalesData, *header_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted published rows for all potentially affected line IDs, before and after the changes."""
    lines = data.stored(LINES)
    line_changes = data.changes(LINES)
    header_changes = data.changes(HEADERS)
    changed_order_lines = KeySet(header_changes, HEADERS.key).select(lines)
    affected_line_ids = changed_order_lines.select(LINES.key).union(
        line_changes.select(LINES.key)
    )
    old_lines = materialize(KeySet(affected_line_ids, LINES.key).select(lines))
    affected_order_ids = old_lines.select(HEADERS.key).union(
        line_changes.select(HEADERS.key)
    )
    old_headers = materialize(
        KeySet(affected_order_ids, HEADERS.key).select(data.stored(HEADERS))
    )
    new_lines = apply_changes(old_lines, line_changes, LINES.key)
    new_headers = apply_changes(old_headers, header_changes, HEADERS.key)
    return (
        join_orders_weighted(
            old_lines, old_headers, *header_columns, join=fan_out_join
        ),
        join_orders_weighted(
            new_lines, new_headers, *header_columns, join=fan_out_join
        ),
    )


def diff_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the line IDs whose published rows differ as multisets, ignoring modification timestamps."""
    compare_columns = [
        column(name) for name in before.drop(ROW_WEIGHT, *_AUDIT_COLUMNS).columns
    ]
    old_rows = with_row_weight(before).select(
        *compare_columns, F.col(ROW_WEIGHT).alias("was"), F.lit(0).alias("now")
    )
    new_rows = with_row_weight(after).select(
        *compare_columns, F.lit(0).alias("was"), F.col(ROW_WEIGHT).alias("now")
    )
    old_count, new_count = F.col("was"), F.col("now")
    versions = (
        old_rows.unionByName(new_rows)
        .groupBy(*compare_columns)
        .agg(*alias_columns(was=F.sum(old_count), now=F.sum(new_count)))
    )
    measures = {
        "rows_before": F.sum(old_count),
        "rows_after": F.sum(new_count),
        "revenue_before": sum_money(old_count * F.col(EXTENDED_PRICE)),
        "revenue_after": sum_money(new_count * F.col(EXTENDED_PRICE)),
    }
    line_totals = versions.groupBy(LINES.key).agg(
        *alias_columns(**measures, differs=F.max(old_count != new_count))
    )
    change_type = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return line_totals.where("differs").select(
        LINES.key, change_type.alias("change_type"), *measures
    )


def compute_product_year_totals(orders: DataFrame) -> DataFrame:
    """Aggregate ``lines`` and ``revenue`` of dated orders by year and product, a grain unaffected by colour changes."""
    dated_orders = with_row_weight(orders).where(F.isnotnull("OrderDate"))
    return dated_orders.groupBy(order_year(), "ProductID").agg(
        *alias_columns(lines=weighted_count(), revenue=revenue())
    )


def apply_delta_to_totals(
    baseline: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Update ``compute_product_year_totals`` output by subtracting the ``before`` rows and adding the ``after`` rows."""
    retractions = with_row_weight(before).withColumn(ROW_WEIGHT, -F.col(ROW_WEIGHT))
    return (
        baseline.unionByName(
            compute_product_year_totals(retractions.unionByName(with_row_weight(after)))
        )
        .groupBy("year", "ProductID")
        .agg(*alias_columns(lines=F.sum("lines"), revenue=sum_money("revenue")))
        .where("lines > 0")
    )


def compare_color_totals(
    old_totals: DataFrame,
    old_products: DataFrame,
    new_totals: DataFrame,
    new_products: DataFrame,
) -> DataFrame:
    """Compare two ``compute_product_year_totals`` snapshots by year and colour, flagging the top colours in each."""

    def sum_by_color(
        totals: DataFrame, products: DataFrame, output_column: str
    ) -> DataFrame:
        totals_with_color = left_join_weighted(
            totals, products.select("ProductID", "Color"), "ProductID"
        )
        return totals_with_color.groupBy("year", "Color").agg(
            weighted_sum("revenue").alias(output_column)
        )

    return (
        sum_by_color(old_totals, old_products, "old")
        .unionByName(
            sum_by_color(new_totals, new_products, "new"), allowMissingColumns=True
        )
        .groupBy("year", "Color")
        .agg(*alias_columns(old=F.sum("old"), new=F.sum("new")))
        .select(
            "year",
            "Color",
            coalesce_money("old").alias("revenue_before"),
            coalesce_money("new").alias("revenue_after"),
            (coalesce_money("new") - coalesce_money("old")).alias("revenue_change"),
            (F.isnotnull("old") & (color_rank("old") == 1)).alias("top_before"),
            (F.isnotnull("new") & (color_rank("new") == 1)).alias("top_after"),
        )
    )


def publish_orders_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the published order lines that the change feeds add, remove or change."""
    data = SalesData(spark, data_dir)
    header_columns = data.table(HEADERS.name).drop(HEADERS.key, *_AUDIT_COLUMNS).columns
    return diff_orders(*get_affected_lines(data, *header_columns))


def restate_color_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored revenue by year and colour after corrections, and show whether the top colour changed.

    The uncorrected totals are stored as a baseline and recomputed whenever the base tables' files
    change. Every run applies the feeds to that baseline rather than to the previous result, so
    corrections are never double-counted.
    """
    data = SalesData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    baseline = _load_baseline(data, warehouse)
    corrected = apply_delta_to_totals(baseline, *get_affected_lines(data, "OrderDate"))
    old_products = fill_missing_product_attributes(data.stored(PRODUCTS))
    new_products = fill_missing_product_attributes(data.corrected(PRODUCTS))
    return warehouse.write(
        RESTATED_TABLE,
        compare_color_totals(baseline, old_products, corrected, new_products),
    )


def _load_baseline(data: SalesData, warehouse: Warehouse) -> DataFrame:
    fingerprint_path = f"{warehouse.path(BASELINE_TABLE)}/_sources"
    source_fingerprint = " ".join(
        data.fingerprint(layout) for layout in (LINES, HEADERS)
    )
    if (
        not warehouse.exists(BASELINE_TABLE)
        or files.read_text(data.spark, fingerprint_path) != source_fingerprint
    ):
        orders = join_orders_weighted(
            data.stored(LINES), data.stored(HEADERS), "OrderDate"
        )
        warehouse.write(BASELINE_TABLE, compute_product_year_totals(orders))
        files.write_text(data.spark, fingerprint_path, source_fingerprint)
    return warehouse.read(BASELINE_TABLE)
