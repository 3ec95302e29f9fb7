"""Order line price analysis: outlier detection and price elasticity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import price_ratio
from ordermill.model.layouts import LINES
from ordermill.model.publish import CATEGORY
from ordermill.model.sales import SalesData
from ordermill.operators.counted import ROW_WEIGHT, with_row_weight
from ordermill.operators.joins import hash_lookup_join, skew_join
from ordermill.operators.quantiles import exact_quantiles
from ordermill.operators.regression import fit_lines_from_moments, compute_moments
from ordermill.task_sizes import small_tasks

MIN_LINES_FOR_MEDIAN = 5
MIN_LINES_FOR_FIT = 30


def find_price_outliers(lines: DataFrame, factor: int) -> DataFrame:
    """Return the typed lines priced more than ``factor`` times above or below their product's median."""
    priced_lines = lines.select(LINES.key, "ProductID", "UnitPrice").where(
        "UnitPrice > 0"
    )
    medians = (
        exact_quantiles(priced_lines, ["ProductID"], "UnitPrice", {"median_price": 50})
        .select("ProductID", "median_price", F.col("value_count").alias("priced_lines"))
        .where(F.col("priced_lines") >= MIN_LINES_FOR_MEDIAN)
    )
    price = F.col("UnitPrice")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    flagged_lines = skew_join(priced_lines, medians, "ProductID").withColumn(
        "direction", direction
    )
    return flagged_lines.where(F.isnotnull("direction"))


def estimate_price_elasticities(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Regress ln(quantity) on ln(net price / list price) per category and channel.

    Each order line counts once per matching product row. Because the log of a ratio is a difference,
    the moments of those pairs can be derived from the line and its product's log list price moments.
    Lines are aggregated directly by category, so no task holds aggregation state for every product.
    """
    net_price = F.col("net_price")
    sales = (
        with_row_weight(orders)
        .selectExpr(
            "ProductID",
            "OnlineOrderFlag",
            "OrderQty",
            ROW_WEIGHT,
            "UnitPrice - UnitPriceDiscount AS net_price",
        )
        .where(
            F.isnotnull("OnlineOrderFlag") & (F.col("OrderQty") > 0) & (net_price > 0)
        )
    )
    list_price_stats = (
        products.where("ListPrice > 0")
        .groupBy("ProductID", CATEGORY)
        .agg(
            *alias_columns(
                versions=F.count("*"),
                mean_list=F.avg(F.log("ListPrice")),
                var_list=F.var_pop(F.log("ListPrice")),
                min_list=F.min("ListPrice"),
                max_list=F.max("ListPrice"),
            )
        )
    )
    observations = (
        hash_lookup_join(sales, list_price_stats, "ProductID")
        .where(F.isnotnull("versions"))
        .withColumns(
            {"x": F.log(net_price) - F.col("mean_list"), "y": F.log("OrderQty")}
        )
        .withColumn(ROW_WEIGHT, F.col(ROW_WEIGHT) * F.col("versions"))
    )
    line_moments = compute_moments(
        observations,
        [CATEGORY, "OnlineOrderFlag"],
        "x",
        "y",
        var_list=F.avg("var_list"),
        min_ratio=F.min(price_ratio(net_price, F.col("max_list"))),
        max_ratio=F.max(price_ratio(net_price, F.col("min_list"))),
    )
    combined_moments = line_moments.withColumns(
        {
            "var_x": F.col("var_x") + F.col("var_list"),
            "min_x": F.log("min_ratio"),
            "max_x": F.log("max_ratio"),
        }
    )
    has_enough_lines = F.col("points") >= MIN_LINES_FOR_FIT
    return fit_lines_from_moments(
        combined_moments, [CATEGORY, "OnlineOrderFlag"]
    ).select(
        CATEGORY,
        "OnlineOrderFlag",
        F.col("points").alias("line_count"),
        F.when(has_enough_lines, F.col("slope")).alias("elasticity"),
        F.when(has_enough_lines, F.col("intercept")).alias("intercept"),
        F.when(has_enough_lines, F.col("r_squared")).alias("r_squared"),
    )


def price_outlier_lines(
    spark: SparkSession, data_dir: str, factor: int = 3
) -> DataFrame:
    """Find lines priced far from the product's median, for example due to a misplaced decimal point."""
    return find_price_outliers(SalesData(spark, data_dir).stored(LINES), factor)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per category and channel how quantity responds to price relative to list price."""
    data = SalesData(spark, data_dir)
    with small_tasks(spark, data.line_count()):
        return estimate_price_elasticities(
            data.counted_orders("OnlineOrderFlag"), data.products()
        )
