"""Checks for key skew and for key constraints that the sources don't enforce."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import column, alias_columns
from ordermill.functions.money import sum_money
from ordermill.model.layouts import HEADERS, LAYOUTS, LINES, PRODUCTS, Layout
from ordermill.model.publish import EXTENDED_PRICE, with_extended_price
from ordermill.model.sales import SalesData
from ordermill.operators.key_bitmaps import find_candidate_duplicate_keys
from ordermill.operators.key_set import KeySet
from ordermill.session import run_concurrently

# This many counters keeps the sketch's frequency error below 0.1% of the total row count.
_SKETCH_COUNTERS = 4096
_SKETCH_ERROR = 0.001


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate ``key_value`` with its ``row_count`` and ``version_count`` (distinct rows).

    Candidates are found from the key column alone; only their rows are then compared on all columns.
    """
    return (
        KeySet(find_candidate_duplicate_keys(df, key), key)
        .select(df)
        .groupBy(*map(column, df.columns))
        .agg(F.count("*").alias("_rows"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(*alias_columns(row_count=F.sum("_rows"), version_count=F.count("*")))
        .where("row_count > 1")
    )


def find_unmatched_keys(
    lines: DataFrame, parents: DataFrame, key: str, parent_name: str
) -> DataFrame:
    """Return the key values present in either the typed lines or their parent table, but not both."""
    lines_by_key = with_extended_price(lines).groupBy(key)
    line_totals = lines_by_key.agg(
        *alias_columns(lines=F.count("*"), revenue=sum_money(EXTENDED_PRICE))
    )
    parent_counts = parents.groupBy(key).agg(F.count("*").alias("parents"))
    problem = F.when(F.isnull("parents"), f"line_without_{parent_name}").when(
        F.isnull("lines"), f"{parent_name}_without_lines"
    )
    output_columns = alias_columns(
        problem=problem, key_value=F.col(key), row_count=F.coalesce("lines", "parents")
    )
    return (
        line_totals.join(parent_counts, key, "full")
        .select(*output_columns, "revenue")
        .where(F.isnotnull("problem"))
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find values that occur in at least ``min_share`` of all rows, using a single-pass frequent-items sketch.

    The result may include values up to 0.2 percentage points below that share.
    """
    threshold = min_share - _SKETCH_ERROR
    if threshold < _SKETCH_ERROR:
        raise ValueError(f"min_share must be at least {2 * _SKETCH_ERROR}.")
    sketch = F.expr(f"approx_top_k({key}, {_SKETCH_COUNTERS}, {_SKETCH_COUNTERS})")
    return (
        df.agg(sketch.alias("top"), F.count("*").alias("total_rows"))
        .select(
            F.lit(key).alias("column_name"),
            F.inline("top").alias("key_value", "row_estimate"),
            "total_rows",
        )
        .where(F.col("row_estimate") >= threshold * F.col("total_rows"))
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate primary keys, distinguishing exact duplicates from conflicting rows."""
    data = SalesData(spark, data_dir)

    def check_table(layout: Layout) -> DataFrame:
        duplicates = find_duplicate_keys(data.table(layout.name), layout.key)
        return duplicates.select(F.lit(layout.name).alias("table_name"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, (partial(check_table, layout) for layout in LAYOUTS)),
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines without a header or product, with their revenue, and unreferenced headers and products."""
    data = SalesData(spark, data_dir)
    lines = data.stored(LINES)
    return find_unmatched_keys(
        lines, data.table(HEADERS.name), HEADERS.key, "header"
    ).unionByName(
        find_unmatched_keys(lines, data.table(PRODUCTS.name), PRODUCTS.key, "product")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot product and customer keys in the order tables, with estimated row counts."""
    data = SalesData(spark, data_dir)
    return find_heavy_hitters(
        data.table(LINES.name), "ProductID", min_share
    ).unionByName(find_heavy_hitters(data.table(HEADERS.name), "CustomerID", min_share))
