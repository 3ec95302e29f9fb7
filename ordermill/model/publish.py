"""Transformations that build the published product dimension and order-line fact tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.categories import CATEGORY_RULES, CategoryRule, derive_category
from ordermill.functions.dates import business_days_between
from ordermill.functions.money import extended_price
from ordermill.operators.counted import left_join_weighted
from ordermill.operators.joins import (
    JoinFunction,
    fan_out_join,
    lookup_join,
    suffix_conflicting_columns,
)

PRODUCT_TABLE = "publish_product"
ORDER_TABLE = "publish_orders"

CATEGORY = "ProductCategoryName"
SUBCATEGORY = "ProductSubCategoryName"
LEAD_TIME = "LeadTimeInBusinessDays"
EXTENDED_PRICE = "TotalLineExtendedPrice"
DEFAULT_COLOR = "N/A"


def fill_missing_product_attributes(
    products: DataFrame, rules: Sequence[CategoryRule] = CATEGORY_RULES
) -> DataFrame:
    """Default missing colours to ``N/A`` and derive missing categories from the subcategory.

    Existing categories are preserved, even if they conflict with the rules.
    """
    category = F.coalesce(CATEGORY, derive_category(F.col(SUBCATEGORY), rules))
    return products.withColumns(
        {"Color": F.coalesce("Color", F.lit(DEFAULT_COLOR)), CATEGORY: category}
    )


def with_lead_time(headers: DataFrame) -> DataFrame:
    """Add the lead time in business days from order date to ship date."""
    return headers.withColumn(
        LEAD_TIME, business_days_between(F.col("OrderDate"), F.col("ShipDate"))
    )


def with_extended_price(lines: DataFrame) -> DataFrame:
    """Add the extended price."""
    price = extended_price(
        F.col("OrderQty"), F.col("UnitPrice"), F.col("UnitPriceDiscount")
    )
    return lines.withColumn(EXTENDED_PRICE, price)


def join_orders(
    lines: DataFrame, headers: DataFrame, join: JoinFunction = fan_out_join
) -> DataFrame:
    """Build the fact rows by joining typed lines to their headers and adding lead time and extended price.

    The default ``join`` keeps unmatched lines and fans out on duplicate headers. Header columns
    whose names conflict with line columns get a ``_header`` suffix. ``TotalOrderFreight`` repeats
    the order's total freight on each line, so summing it over lines overcounts.
    """
    join_key = "SalesOrderID"
    reserved_columns = (f"{join_key}_header", LEAD_TIME, EXTENDED_PRICE)
    lines = lines.drop(*reserved_columns)
    headers = headers.drop(*reserved_columns)
    headers = suffix_conflicting_columns(
        with_lead_time(headers), lines, join_key, "_header"
    )
    joined = join(lines, headers, join_key)
    return with_extended_price(joined).withColumnRenamed("Freight", "TotalOrderFreight")


def join_orders_weighted(
    lines: DataFrame,
    headers: DataFrame,
    *header_columns: str,
    join: JoinFunction = lookup_join,
) -> DataFrame:
    """Join lines to the given header columns for reporting, using row weights instead of fanning out."""
    projected_headers = with_lead_time(headers).select("SalesOrderID", *header_columns)
    return left_join_weighted(
        with_extended_price(lines), projected_headers, "SalesOrderID", join
    )
