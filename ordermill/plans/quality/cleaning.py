"""Audits of silent changes made by type coercion and imputation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.categories import derive_category
from ordermill.functions.columns import array_where, struct_of
from ordermill.functions.money import safe_divide
from ordermill.functions.parsing import null_if_missing
from ordermill.model.layouts import (
    BOOLEAN,
    HEADERS,
    LAYOUTS,
    LINES,
    PRODUCTS,
    TEXT,
    Layout,
)
from ordermill.model.measures import (
    product_sales_sums,
    sum_by_product_attributes,
    with_product_sales,
)
from ordermill.model.publish import (
    CATEGORY,
    LEAD_TIME,
    SUBCATEGORY,
    join_orders_weighted,
)
from ordermill.model.sales import MONTH_ONLY, SalesData
from ordermill.operators.counted import (
    collapse_duplicates,
    weighted_count,
    weighted_sum,
)


def find_silent_coercions(raw: DataFrame, layout: Layout) -> DataFrame:
    """Count the non-missing values coerced to null and the missing flags coerced to true."""
    coercions = []
    for name, column_type in layout.columns.items():
        if column_type.unreadable or column_type is TEXT:
            continue
        raw_value = null_if_missing(F.col(name))
        if column_type is BOOLEAN:
            is_coerced = raw_value.isNull()
            effect = "made_true"
        else:
            is_coerced = raw_value.isNotNull() & column_type.parse(F.col(name)).isNull()
            effect = "nulled"
        coercion = struct_of(
            column_name=F.lit(name), raw_value=raw_value, effect=F.lit(effect)
        )
        coercions.append((is_coerced, coercion))
    return (
        raw.select(
            F.lit(layout.name).alias("table_name"), F.inline(array_where(coercions))
        )
        .groupBy("table_name", "column_name", "raw_value", "effect")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "row_share", safe_divide(F.col("row_count"), raw.agg(F.count("*")).scalar())
        )
    )


def summarize_category_origins(
    stored_products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate product rows, lines and revenue by subcategory, published category and category origin.

    The origin is ``given`` (from the source), ``derived`` (from the rules), ``contradicted`` (the source
    conflicts with the rules) or ``unmapped`` (still missing).
    """
    source_category = F.col(CATEGORY)
    derived_category = F.col("by_rule")
    origin = (
        F.when(source_category.isNull() & derived_category.isNull(), "unmapped")
        .when(source_category.isNull(), "derived")
        .when(source_category != derived_category, "contradicted")
        .otherwise("given")
    )
    products = collapse_duplicates(
        stored_products.withColumn("by_rule", derive_category(F.col(SUBCATEGORY))),
        "ProductID",
        SUBCATEGORY,
        F.coalesce(source_category, derived_category).alias(CATEGORY),
        origin.alias("origin"),
    )
    product_sales = with_product_sales(products, lines)
    return product_sales.groupBy(SUBCATEGORY, CATEGORY, "origin").agg(
        *product_sales_sums()
    )


def compute_lead_times_by_date_precision(
    orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute mean lead time per category, overall and split by full versus month-only order dates."""
    is_month_only = F.col(MONTH_ONLY)
    lead_time = F.col(LEAD_TIME)
    aggregates = {
        "full_date_lines": weighted_count(lead_time.isNotNull() & ~is_month_only),
        "month_only_lines": weighted_count(lead_time.isNotNull() & is_month_only),
        "all_days": weighted_sum(lead_time),
        "full_date_days": weighted_sum(F.when(~is_month_only, lead_time)),
        "month_only_days": weighted_sum(F.when(is_month_only, lead_time)),
    }
    totals = sum_by_product_attributes(orders, products, [], [CATEGORY], aggregates)
    full_date_lines = F.col("full_date_lines")
    month_only_lines = F.col("month_only_lines")
    return totals.where(full_date_lines + month_only_lines > 0).select(
        CATEGORY,
        full_date_lines,
        month_only_lines,
        safe_divide(F.col("all_days"), full_date_lines + month_only_lines).alias(
            "average_all"
        ),
        safe_divide(F.col("full_date_days"), full_date_lines).alias(
            "average_full_date"
        ),
        safe_divide(F.col("month_only_days"), month_only_lines).alias(
            "average_month_only"
        ),
    )


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unparseable amounts and ship dates coerced to null, and missing flags coerced to true."""
    data = SalesData(spark, data_dir)
    reports = [
        find_silent_coercions(data.table(layout.name), layout) for layout in LAYOUTS
    ]
    return reduce(DataFrame.unionByName, reports)


def category_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the origin of published categories and the revenue attributed to each origin."""
    data = SalesData(spark, data_dir)
    return summarize_category_origins(data.stored(PRODUCTS), data.stored(LINES))


def month_only_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how defaulting month-only order dates to the 1st distorts each category's lead time."""
    data = SalesData(spark, data_dir)
    headers = data.typed_with_precision(data.table(HEADERS.name))
    orders = join_orders_weighted(data.stored(LINES), headers, LEAD_TIME, MONTH_ONLY)
    return compute_lead_times_by_date_precision(orders, data.products())
