"""Validation of published order lines and reconciliation of their reported revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import array_where, alias_columns, struct_of
from ordermill.functions.money import sum_money
from ordermill.model.layouts import HEADERS, LINES, PRODUCTS
from ordermill.model.measures import revenue
from ordermill.model.publish import (
    EXTENDED_PRICE,
    join_orders_weighted,
    with_extended_price,
)
from ordermill.model.sales import SalesData
from ordermill.operators.counted import ROW_WEIGHT, weighted_count, with_row_weight
from ordermill.operators.joins import hash_lookup_join, lookup_join, skew_join
from ordermill.operators.key_set import KeySet
from ordermill.operators.running import scan_groups
from ordermill.sources.scratch import materialize
from ordermill.task_sizes import small_tasks

# Validation failure conditions for a line that has been joined to its header and product.
_HEADER_PROBLEM = "shipped_before_order"
_PROBLEMS = {
    _HEADER_PROBLEM: "to_date(ShipDate) < to_date(OrderDate)",
    "unpriced": f"{EXTENDED_PRICE} IS NULL",
    "zero_quantity": "OrderQty = 0",
    "discount_over_price": "UnitPriceDiscount > UnitPrice",
    "below_cost": "OrderQty > 0 AND UnitPrice - UnitPriceDiscount < highest_cost",
}

# The weight of a stored line at each stage, given its number of matching header and product rows.
_STAGE_WEIGHTS = {
    "stored": "1",
    "header_fanout": "headers - 1",
    "product_fanout": "headers * (products - 1)",
    "undated": "undated_headers * products",
    "reported": "(headers - undated_headers) * products",
}


def reconcile_revenue(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute line counts and revenue at five stages in a single pass over the typed lines.

    In every column, stored + header_fanout + product_fanout - undated = reported.
    """
    header_counts = headers.groupBy("SalesOrderID").agg(
        *alias_columns(
            headers=F.count("*"), undated_headers=F.count_if(F.isnull("OrderDate"))
        )
    )
    product_counts = products.groupBy("ProductID").agg(F.count("*").alias("products"))
    line_totals = (
        lookup_join(with_extended_price(lines), header_counts, "SalesOrderID")
        .groupBy("ProductID", "headers", "undated_headers")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.isnull(EXTENDED_PRICE)).alias("unpriced"),
            F.sum(EXTENDED_PRICE).alias("value"),
        )
    )
    # A left join keeps an unmatched line once, and a line with no header counts as undated.
    match_count_columns = ["headers", "undated_headers", "products"]
    joined = lookup_join(line_totals, product_counts, "ProductID").fillna(
        1, match_count_columns
    )
    stages = [
        struct_of(
            stage=F.lit(stage),
            line_count=F.expr(f"coalesce(sum(lines * ({weight})), 0)"),
            unpriced_lines=F.expr(f"coalesce(sum(unpriced * ({weight})), 0)"),
            revenue=sum_money(F.expr(f"value * ({weight})")),
        )
        for stage, weight in _STAGE_WEIGHTS.items()
    ]
    return joined.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def find_suspect_order_lines(
    lines: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return weighted order lines for only the typed lines that fail a check on at least one joined row.

    Valid lines are shuffled once, to look up their product's highest cost, and never joined to a header.
    """
    misdated_keys = KeySet(headers.where(_PROBLEMS[_HEADER_PROBLEM]), HEADERS.key)
    max_costs = products.groupBy("ProductID").agg(
        F.max("StandardCost").alias("highest_cost")
    )
    is_invalid = " OR ".join(
        f"({condition})"
        for name, condition in _PROBLEMS.items()
        if name != _HEADER_PROBLEM
    )
    lines = lines.select(
        LINES.key,
        HEADERS.key,
        "ProductID",
        "OrderQty",
        "UnitPrice",
        "UnitPriceDiscount",
    )
    invalid_lines = with_extended_price(
        hash_lookup_join(misdated_keys.exclude(lines), max_costs, "ProductID")
    ).where(is_invalid)
    suspect_lines = materialize(
        misdated_keys.select(lines).unionByName(invalid_lines.select(lines.columns))
    )
    return join_orders_weighted(
        suspect_lines,
        KeySet(suspect_lines, HEADERS.key).select(headers),
        "OrderDate",
        "ShipDate",
    )


def find_line_problems(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per line and failed check, with the affected joined row count and revenue.

    A line counts once per product row for which the check fails, but is never joined to those rows.
    """
    product_stats = products.groupBy("ProductID").agg(
        *alias_columns(
            versions=F.count("*"),
            costed=F.count("StandardCost"),
            lowest_cost=F.min("StandardCost"),
            highest_cost=F.max("StandardCost"),
        )
    )
    problems = array_where(
        (F.expr(condition), F.lit(name)) for name, condition in _PROBLEMS.items()
    )
    net_price = F.col("UnitPrice") - F.col("UnitPriceDiscount")
    # Null only for lines priced between their product's lowest and highest cost; those are counted below.
    match_count = F.when(
        F.col("problem") != "below_cost", F.coalesce("versions", F.lit(1))
    ).when(net_price < F.col("lowest_cost"), F.col("costed"))
    violations = materialize(
        lookup_join(with_row_weight(orders), product_stats, "ProductID")
        .withColumn("problem", F.explode(problems))
        .select(
            LINES.key,
            "problem",
            "ProductID",
            EXTENDED_PRICE,
            ROW_WEIGHT,
            *alias_columns(amount=net_price, matches=match_count),
        )
    )
    return (
        violations.where(F.isnotnull("matches"))
        .unionByName(
            _count_higher_cost_versions(violations.where(F.isnull("matches")), products)
        )
        .withColumn(ROW_WEIGHT, F.col(ROW_WEIGHT) * F.col("matches"))
        .groupBy(LINES.key, "problem")
        .agg(*alias_columns(row_count=weighted_count(), revenue=revenue()))
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored lines with the yearly report, accounting for join fan-out and dropped undated lines."""
    data = SalesData(spark, data_dir)
    return reconcile_revenue(
        data.stored(LINES), data.stored(HEADERS), data.stored(PRODUCTS)
    )


def order_line_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines whose dates, prices or quantities violate business rules."""
    data = SalesData(spark, data_dir)
    with small_tasks(spark, data.line_count()):
        if data.is_published():
            orders = data.counted_orders("OrderDate", "ShipDate")
        else:
            orders = find_suspect_order_lines(
                data.stored(LINES), data.stored(HEADERS), data.products()
            )
        return find_line_problems(orders, data.products())


def _count_higher_cost_versions(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Set ``matches`` to the number of product rows costing more than the line's ``amount``, via a running count."""
    matched_products = skew_join(
        products, lines.select("ProductID").distinct(), "ProductID", "left_semi"
    )
    cost_counts = matched_products.groupBy(
        "ProductID", F.col("StandardCost").alias("amount")
    ).agg(F.count("*").alias("versions"))
    lines_and_costs = lines.withColumn("versions", F.lit(0)).unionByName(
        cost_counts, allowMissingColumns=True
    )
    running_counts = scan_groups(
        lines_and_costs,
        ["ProductID"],
        [F.desc_nulls_last("amount"), "versions"],
        sums=["versions"],
    )
    return (
        running_counts.where("versions = 0")
        .withColumn("matches", F.col("versions_before"))
        .select(*lines.columns)
    )
