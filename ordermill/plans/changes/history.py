"""SCD Type 2 product history, and revenue by product colour as of the order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import sum_money
from ordermill.model.layouts import PRODUCTS
from ordermill.model.measures import order_year, revenue
from ordermill.model.publish import CATEGORY, fill_missing_product_attributes
from ordermill.model.sales import SalesData
from ordermill.operators.asof import asof_join
from ordermill.operators.counted import weighted_count, with_row_weight
from ordermill.operators.ranking import top_n_per_group
from ordermill.operators.running import scan_groups
from ordermill.plans.revenue.colors import color_rank
from ordermill.sources.warehouse import Warehouse

HISTORY_TABLE = "product_history"
TRACKED_COLUMNS = ("Color", CATEGORY, "StandardCost", "ListPrice")


def build_product_timeline(
    current_products: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build ``(ProductID, since, state)`` rows with the published tracked attributes effective from ``since``.

    The initial row has a null ``since``, and a delete has a null ``state``. Changes with the same
    product and timestamp are deduplicated, keeping the highest ``ChangeID``.
    """
    state = F.struct(*TRACKED_COLUMNS)
    deduplicated_changes = top_n_per_group(
        changes, ["ProductID", "ModifiedDate"], [F.desc("ChangeID")]
    )
    changed_states = fill_missing_product_attributes(deduplicated_changes).select(
        "ProductID",
        *alias_columns(
            since=F.col("ModifiedDate"), state=F.when(~F.col("IsDeleted"), state)
        )
    )
    initial_states = fill_missing_product_attributes(current_products).select(
        "ProductID", state.alias("state")
    )
    return changed_states.unionByName(initial_states, allowMissingColumns=True)


def build_scd2_versions(timeline: DataFrame) -> DataFrame:
    """Build one numbered version per period in which a product existed with unchanged tracked attributes.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive; null means unbounded. Both passes
    over the timeline distribute products with many changes across multiple tasks.
    """
    # Wrap the state in a struct so that the scan doesn't skip the null state of a delete.
    wrapped = timeline.withColumn("step", F.struct("state"))
    forward_scan = scan_groups(wrapped, ["ProductID"], ["since"], lasts=["step"])
    transitions = forward_scan.where("NOT state <=> step_before.state").select(
        "ProductID", "since", "state", F.isnotnull("state").cast("int").alias("opened")
    )
    backward_scan = scan_groups(
        transitions,
        ["ProductID"],
        [F.desc_nulls_last("since")],
        sums=["opened"],
        lasts=["since"],
    )
    return backward_scan.where("opened = 1").select(
        "ProductID",
        (F.col("opened_total") - F.col("opened_before"))
        .cast("int")
        .alias("version_no"),
        "state.*",
        F.col("since").alias("valid_from"),
        F.col("since_before").alias("valid_to"),
    )


def compute_point_in_time_color_totals(
    orders: DataFrame, timeline: DataFrame
) -> DataFrame:
    """Aggregate line count and revenue by year and product colour as of the order timestamp."""
    sales = (
        with_row_weight(orders)
        .where(F.isnotnull("OrderDate"))
        .groupBy("ProductID", "OrderDate")
        .agg(*alias_columns(lines=weighted_count(), revenue=revenue()))
    )
    color_history = timeline.select(
        "ProductID", F.col("since").alias("OrderDate"), "state.Color"
    )
    return (
        asof_join(sales, color_history, ["ProductID"], "OrderDate")
        .groupBy(order_year(), "Color")
        .agg(*alias_columns(line_count=F.sum("lines"), revenue=sum_money("revenue")))
        .withColumn("is_top", color_rank() == 1)
    )


def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each product's colour, category, cost and list price."""
    data = SalesData(spark, data_dir)
    timeline = build_product_timeline(data.current(PRODUCTS), data.changes(PRODUCTS))
    return Warehouse(spark, output_dir).write(
        HISTORY_TABLE, build_scd2_versions(timeline)
    )


def color_revenue_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by year and colour at order time, so later colour changes don't alter historical totals."""
    data = SalesData(spark, data_dir)
    timeline = build_product_timeline(data.current(PRODUCTS), data.changes(PRODUCTS))
    return compute_point_in_time_color_totals(
        data.counted_orders("OrderDate"), timeline
    )
