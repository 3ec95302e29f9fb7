"""Revenue by product category. Unknown and uncategorised products share the null category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import coalesce_money, safe_divide
from ordermill.model.measures import (
    average_lead_time,
    lead_time_sums,
    order_year,
    revenue,
    sum_by_product_attributes,
)
from ordermill.model.publish import CATEGORY, LEAD_TIME, EXTENDED_PRICE, SUBCATEGORY
from ordermill.model.sales import SalesData
from ordermill.operators.counted import weighted_count, left_join_weighted, weighted_sum
from ordermill.operators.joins import hash_lookup_join
from ordermill.operators.quantiles import approx_quantiles
from ordermill.operators.ranking import top_n_per_group
from ordermill.operators.series import fill_date_gaps
from ordermill.sources.scratch import materialize
from ordermill.task_sizes import small_tasks


def compute_revenue_rollup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up totals at ``depth`` 0 (grand total), 1 (year), 2 (plus category) and 3 (plus subcategory).

    Distinct order counts are not additive, and computing them per depth would shuffle the lines
    four times. Instead, each order's first row in every group is flagged and the flags are summed.
    Pre-aggregation limits each order to one row per report row, regardless of its size.
    """
    levels = ["year", CATEGORY, SUBCATEGORY]
    aggregations = {
        "line_count": weighted_count(),
        "units": weighted_sum("OrderQty"),
        "revenue": revenue(),
    }
    aggregations.update(lead_time_sums())
    per_order = (
        left_join_weighted(
            orders,
            products.select("ProductID", CATEGORY, SUBCATEGORY),
            "ProductID",
            hash_lookup_join,
        )
        .groupBy("SalesOrderID", order_year(), CATEGORY, SUBCATEGORY)
        .agg(*alias_columns(**aggregations))
    )

    order_window = Window.partitionBy("SalesOrderID").orderBy(*levels)
    group_starts = [F.row_number().over(order_window) == 1]
    for level in levels:
        group_starts.append(
            group_starts[-1] | ~F.lag(level).over(order_window).eqNullSafe(F.col(level))
        )
    order_flags = {
        f"orders_{depth}": is_start.cast("long")
        for depth, is_start in enumerate(group_starts)
    }

    sum_exprs = [F.sum(name).alias(name) for name in (*aggregations, *order_flags)]
    per_subcategory = (
        per_order.withColumns(order_flags).groupBy(*levels).agg(*sum_exprs)
    )
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    order_count = F.get(F.array(*order_flags), "depth").alias("order_count")
    return (
        per_subcategory.rollup(*levels)
        .agg(depth, *sum_exprs)
        .select(
            "depth",
            *levels,
            "line_count",
            order_count,
            "units",
            "revenue",
            average_lead_time(),
        )
    )


def find_best_sellers(orders: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products by revenue per year and category, with their revenue share."""
    aggregations = {"units": weighted_sum("OrderQty"), "revenue": revenue()}
    dated_orders = orders.where(F.isnotnull("OrderDate"))
    per_product = materialize(
        sum_by_product_attributes(
            dated_orders,
            products,
            [order_year()],
            [CATEGORY, "ProductID"],
            aggregations,
        )
    )
    per_category = per_product.groupBy(
        *alias_columns(its_year=F.col("year"), its_category=F.col(CATEGORY))
    )
    category_totals = per_category.agg(F.sum("revenue").alias("category_revenue"))
    sort_order = [F.desc("revenue"), F.asc("ProductID")]
    top_products = top_n_per_group(
        per_product, ["year", CATEGORY], sort_order, count, "revenue_rank"
    )
    join_condition = [
        F.equal_null("year", "its_year"),
        F.equal_null(CATEGORY, "its_category"),
    ]
    share = safe_divide(F.col("revenue"), F.col("category_revenue")).alias(
        "category_share"
    )
    return top_products.join(category_totals, join_condition).select(
        "year", CATEGORY, "revenue_rank", "ProductID", "units", "revenue", share
    )


def compute_daily_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily revenue per category over the full date range, with 28-day and year-to-date totals."""
    dated_orders = orders.where(F.isnotnull("OrderDate"))
    order_day = F.to_date("OrderDate").alias("order_day")
    daily_revenue = sum_by_product_attributes(
        dated_orders, products, [order_day], [CATEGORY], {"revenue": revenue()}
    )
    epoch_day = F.unix_date("order_day")
    rolling_28d_window = (
        Window.partitionBy(CATEGORY).orderBy(epoch_day).rangeBetween(-27, 0)
    )
    ytd_window = Window.partitionBy(CATEGORY, F.year("order_day")).orderBy(epoch_day)
    return fill_date_gaps(daily_revenue, [CATEGORY], "order_day").select(
        CATEGORY,
        "order_day",
        coalesce_money("revenue").alias("revenue"),
        coalesce_money(F.sum("revenue").over(rolling_28d_window)).alias("revenue_28d"),
        coalesce_money(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
    )


def estimate_line_value_quantiles(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of non-null extended prices per year and category."""
    dated_orders = orders.where(F.isnotnull("OrderDate")).select("*", order_year())
    lines = left_join_weighted(
        dated_orders, products.select("ProductID", CATEGORY), "ProductID"
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    quantiles = approx_quantiles(lines, ["year", CATEGORY], EXTENDED_PRICE, percentiles)
    return quantiles.withColumnRenamed("value_count", "line_count")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue, orders and lead time by year, category and subcategory, with subtotals."""
    data = SalesData(spark, data_dir)
    with small_tasks(spark, data.line_count()):
        return materialize(
            compute_revenue_rollup(
                data.counted_orders("OrderDate", LEAD_TIME), data.products()
            )
        )


def top_products_by_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find the products with the most revenue in each year and category."""
    data = SalesData(spark, data_dir)
    return find_best_sellers(data.counted_orders("OrderDate"), data.products(), count)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily revenue series per category, with 28-day and year-to-date totals."""
    data = SalesData(spark, data_dir)
    return compute_daily_trend(data.counted_orders("OrderDate"), data.products())


def approx_line_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order-line value for each year and category."""
    data = SalesData(spark, data_dir)
    return estimate_line_value_quantiles(
        data.counted_orders("OrderDate"), data.products()
    )
