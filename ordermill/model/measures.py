"""Measures and aggregations shared by reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import coalesce_money, safe_divide, sum_money
from ordermill.model.publish import LEAD_TIME, EXTENDED_PRICE, with_extended_price
from ordermill.operators.counted import (
    weighted_count,
    with_row_weight,
    left_join_weighted,
    weighted_sum,
)
from ordermill.operators.joins import lookup_join


def order_year() -> Column:
    """Return the calendar year of the order date, aliased as ``year``."""
    return F.year("OrderDate").alias("year")


def revenue() -> Column:
    """Sum extended prices over weighted order lines, treating nulls as 0."""
    return coalesce_money(weighted_sum(EXTENDED_PRICE))


def lead_time_sums() -> dict[str, Column]:
    """Return additive partial aggregates for the average lead time of weighted order lines."""
    return {
        "lead_days": weighted_sum(LEAD_TIME),
        "measured_lines": weighted_count(F.isnotnull(LEAD_TIME)),
    }


def average_lead_time() -> Column:
    """Compute the average from a row's ``lead_time_sums``, or null if no line has a lead time."""
    return safe_divide(F.col("lead_days"), F.col("measured_lines")).alias(
        "average_lead_time"
    )


def sum_by_product_attributes(
    orders: DataFrame,
    products: DataFrame,
    order_keys: Sequence[str | Column],
    product_keys: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Left-join order lines to products and compute additive, weighted ``sums`` grouped by keys from both.

    Lines are pre-aggregated by product to avoid join skew. This reduces a best-seller to a few
    rows, whether or not the product table is small enough to broadcast.
    """
    product_totals = (
        with_row_weight(orders)
        .groupBy("ProductID", *order_keys)
        .agg(*alias_columns(**sums))
    )
    attributes = products.select(*dict.fromkeys(["ProductID", *product_keys]))
    order_key_names = product_totals.columns[1 : 1 + len(order_keys)]
    return (
        left_join_weighted(product_totals, attributes, "ProductID")
        .groupBy(*order_key_names, *product_keys)
        .agg(*(weighted_sum(name).alias(name) for name in sums))
    )


def with_product_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each product's ``lines`` count and ``revenue`` from typed order lines. Both are null if unsold."""
    lines_by_product = with_extended_price(lines).groupBy("ProductID")
    sales = lines_by_product.agg(
        *alias_columns(lines=F.count("*"), revenue=sum_money(EXTENDED_PRICE))
    )
    return lookup_join(products, sales, "ProductID")


def product_sales_sums() -> list[Column]:
    """Return aggregate expressions for weighted product rows enriched by ``with_product_sales``."""
    return alias_columns(
        product_rows=weighted_count(),
        line_count=F.zeroifnull(weighted_sum("lines")),
        revenue=coalesce_money(weighted_sum("revenue")),
    )


def sum_by_order(lines: DataFrame, headers: DataFrame, **sums: Column) -> DataFrame:
    """Return ``revenue``, additional ``sums`` and header columns for each order that has lines.

    ``headers`` must have one row per order. Pre-aggregating makes the join one-to-one, which avoids skew.
    """
    aggregates = alias_columns(revenue=sum_money(EXTENDED_PRICE), **sums)
    order_totals = with_extended_price(lines).groupBy("SalesOrderID").agg(*aggregates)
    return order_totals.join(headers, "SalesOrderID", "left")
