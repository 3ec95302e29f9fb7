"""Inspect delivered CSV files before loading them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.csv_text import split_fields, split_records
from ordermill.functions.dates import parse_date
from ordermill.functions.free_form_dates import parse_free_form_date
from ordermill.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    matches_pattern,
    null_if_missing,
)
from ordermill.model.deliveries import (
    DELIVERIES_TABLE,
    map_fields_to_columns,
    validate_files,
    has_extra_fields,
    explode_records,
)
from ordermill.model.layouts import HEADERS, PRODUCTS
from ordermill.model.sales import SalesData

_PRODUCT_COLUMNS = (
    "ProductID",
    "ProductName",
    "MakeFlag",
    "Color",
    "SafetyStockLevel",
    "ReorderPoint",
    "StandardCost",
    "ListPrice",
    "Weight",
    "ProductCategoryName",
    "ProductSubCategoryName",
    "Description",
)

# Order matters: a column gets the first type whose pattern matches all of its values.
TYPE_PATTERNS = {
    "integer": INTEGER_PATTERN,
    "float": NUMBER_PATTERN,
    "boolean": "(?i:true|false)",
}


def scan_files(
    deliveries: DataFrame, file_name: str, columns: tuple[str, ...]
) -> DataFrame:
    """Read ``FileID``, ``record_no`` and ``columns`` from matching files, skipping records with extra fields."""
    files = validate_files(deliveries.where(F.col("FileName") == file_name))
    return (
        map_fields_to_columns(files, columns)
        .where(~has_extra_fields())
        .select("FileID", "record_no", *columns)
    )


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of every file with a known layout."""
    records = explode_records(
        validate_files(deliveries).where(F.isnotnull("required"))
    ).where(~has_extra_fields())
    is_data_row = F.col("record_no") > 0
    cells = records.select(
        "*", F.posexplode("header").alias("place", "column_name")
    ).withColumn(
        "value", F.when(is_data_row, null_if_missing(F.get("fields", F.col("place"))))
    )
    column_stats = cells.groupBy(
        "FileID", (F.col("place") + 1).alias("column_no"), "column_name"
    ).agg(
        F.count("value").alias("value_count"),
        F.count_if(is_data_row & F.isnull("value")).alias("missing_count"),
        *(
            F.every(matches_pattern(F.col("value"), pattern)).alias(dtype)
            for dtype, pattern in TYPE_PATTERNS.items()
        ),
    )
    inferred_type = F.coalesce(
        F.when(F.col("value_count") == 0, "empty"),
        *(F.when(F.col(dtype), dtype) for dtype in TYPE_PATTERNS),
        F.lit("string"),
    ).alias("inferred_type")
    return column_stats.select(
        "FileID",
        "column_no",
        "column_name",
        inferred_type,
        "value_count",
        "missing_count",
    )


def check_schemas(deliveries: DataFrame) -> DataFrame:
    """Report each file's status, missing and extra columns, and counts of records with too few or too many fields."""
    field_counts = F.transform(
        split_records(F.col("FileText")), lambda record: F.size(split_fields(record))
    )
    header_size = F.size("header")
    checks = {
        "missing_columns": F.array_join(
            F.sort_array(F.array_except("required", "header")), ","
        ),
        "extra_columns": F.array_join(
            F.sort_array(F.array_except("header", "required")), ","
        ),
        "record_count": (F.size("widths") - 1).cast("long"),
        "short_records": F.size(
            F.filter("widths", lambda field_count: field_count < header_size)
        ).cast("long"),
        "long_records": F.size(
            F.filter("widths", lambda field_count: field_count > header_size)
        ).cast("long"),
    }
    is_readable = F.isnotnull("required") & F.isnotnull("header")
    return (
        validate_files(deliveries)
        .withColumn("widths", F.when(is_readable, field_counts))
        .select(
            "FileID",
            "FileName",
            "status",
            *(F.when(is_readable, value).alias(name) for name, value in checks.items()),
        )
    )


def read_order_dates(deliveries: DataFrame) -> DataFrame:
    """Return the raw date, parsed date and parse status of each delivered order.

    ``reading`` is ``standard`` if the strict parser also accepts the value, ``free_form`` if only the
    lenient parser does, and otherwise ``missing`` or ``unreadable``.
    """
    raw_value = F.col("raw_value")
    parse_status = (
        F.when(raw_value.isNull(), "missing")
        .when(F.isnull("OrderDate"), "unreadable")
        .when(parse_date(raw_value).isNull(), "free_form")
        .otherwise("standard")
    )
    date_text = F.col("OrderDate")
    return (
        scan_files(deliveries, HEADERS.file_name, ("OrderDate",))
        .select(
            "FileID",
            "record_no",
            *alias_columns(
                raw_value=date_text, OrderDate=parse_free_form_date(date_text)
            ),
        )
        .withColumn("reading", parse_status)
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered product files into one raw table, mapping columns by each file's header."""
    deliveries = SalesData(spark, data_dir).table(DELIVERIES_TABLE)
    return scan_files(deliveries, PRODUCTS.file_name, _PRODUCT_COLUMNS).drop(
        "record_no"
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in every delivery, to show schema drift between them."""
    return infer_column_types(SalesData(spark, data_dir).table(DELIVERIES_TABLE))


def csv_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivery for required columns and for records with the wrong number of fields."""
    return check_schemas(SalesData(spark, data_dir).table(DELIVERIES_TABLE))


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form order dates in delivered files, detecting the format per value."""
    return read_order_dates(SalesData(spark, data_dir).table(DELIVERIES_TABLE))
