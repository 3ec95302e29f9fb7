"""Detect inconsistent labels, such as ``Red`` and ``red``, that reports group separately."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.model.layouts import LINES, PRODUCTS
from ordermill.model.measures import product_sales_sums, with_product_sales
from ordermill.model.publish import CATEGORY, SUBCATEGORY
from ordermill.model.sales import SalesData
from ordermill.operators.counted import ROW_WEIGHT, collapse_duplicates

LABEL_COLUMNS = ("Color", CATEGORY, SUBCATEGORY)


def find_label_variants(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return labels that differ from the canonical spelling only in case or whitespace, with their sales.

    The canonical ``usual_label`` is the spelling on the most product rows, with ties broken by code point order.
    """
    product_sales = with_product_sales(
        collapse_duplicates(products, "ProductID", *LABEL_COLUMNS), lines
    )
    label_totals = (
        product_sales.unpivot(
            [ROW_WEIGHT, "lines", "revenue"],
            list(LABEL_COLUMNS),
            "column_name",
            "label",
        )
        .where(F.isnotnull("label"))
        .groupBy("column_name", "label")
        .agg(*product_sales_sums())
    )
    normalized_label = F.lower(F.trim(F.regexp_replace("label", r"[\s\p{Z}]+", " ")))
    frequency_window = Window.partitionBy("column_name", normalized_label).orderBy(
        F.desc("product_rows"), "label"
    )
    with_canonical_label = label_totals.withColumn(
        "usual_label", F.first("label").over(frequency_window)
    )
    return with_canonical_label.where("label != usual_label")


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical spellings of colours and categories, and the revenue reported under each."""
    data = SalesData(spark, data_dir)
    return find_label_variants(data.stored(PRODUCTS), data.stored(LINES))
