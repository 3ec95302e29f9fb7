"""Infer types for extra columns in delivered files, then store and profile them."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import column, alias_columns, struct_of
from ordermill.functions.parsing import (
    matches_pattern,
    null_if_missing,
    parse_double,
    parse_integer,
)
from ordermill.model.deliveries import (
    DELIVERIES_TABLE,
    validate_files,
    delivery_table_name,
    filter_valid_files,
    sound_records,
)
from ordermill.model.layouts import LAYOUTS, Layout
from ordermill.model.sales import SalesData
from ordermill.operators.counted import (
    ROW_WEIGHT,
    collapse_duplicates,
    weighted_count,
    weighted_sum,
)
from ordermill.plans.deliveries.inspection import TYPE_PATTERNS
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import deduplicate_column_names
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse

_PARSERS = {
    "integer": parse_integer,
    "float": parse_double,
    "boolean": lambda text: text.try_cast("boolean"),
}
_CELLS_SCHEMA = "array<struct<column_name: string, stored_type: string, value: string, number: double>>"


def with_typed_extras(files: DataFrame, layout: Layout) -> DataFrame:
    """Return valid records with the layout's columns followed by every extra column found in its files.

    Each extra column is cast to the narrowest type that fits all of its values, falling back to string.
    """
    extra_headers = filter_valid_files(files, layout).select(
        F.explode(F.array_except("header", "required")).alias("name")
    )
    extra_names = sorted(extra_headers.agg(F.collect_set("name")).first()[0])
    fields = [
        F.get("fields", F.array_position("header", name).cast("int") - 1)
        for name in extra_names
    ]
    extras = (
        F.array(*map(null_if_missing, fields)).cast("array<string>").alias("extras")
    )
    records = materialize(
        sound_records(files, layout, [extras]).select(*layout.columns, "extras")
    )

    values = records.select(F.posexplode("extras").alias("place", "value")).where(
        F.isnotnull("value")
    )
    narrowest_type = F.coalesce(
        *(
            F.when(F.every(matches_pattern(values.value, pattern)), dtype)
            for dtype, pattern in TYPE_PATTERNS.items()
        )
    )
    inferred_types = dict(values.groupBy("place").agg(narrowest_type).collect())
    stored_names = deduplicate_column_names([*layout.columns, *extra_names])[
        len(layout.columns) :
    ]
    typed_extras = [
        _PARSERS.get(inferred_types.get(index), null_if_missing)(
            F.col("extras")[index]
        ).alias(name)
        for index, name in enumerate(stored_names)
    ]
    return records.select(*layout.columns, *typed_extras)


def profile_typed_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, its non-null, null and distinct counts, and its sum if numeric."""
    cells = df.select(_unpivot_columns(df, column))
    # Zero-weight placeholders give every column a row even if the table is empty, without affecting the counts.
    placeholders = df.sparkSession.range(1).select(
        _unpivot_columns(df, lambda _: F.lit(0)), F.lit(0).alias(ROW_WEIGHT)
    )
    aggregations = alias_columns(
        value_count=weighted_count(F.isnotnull("value")),
        null_count=weighted_count(F.isnull("value")),
        distinct_count=F.count_if(F.isnotnull("value") & (F.col(ROW_WEIGHT) > 0)),
        number_total=weighted_sum("number"),
    )
    return (
        collapse_duplicates(cells, *cells.columns)
        .union(placeholders)
        .groupBy("column_name", "stored_type")
        .agg(*aggregations)
    )


def store_extra_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store delivered records with inferred types for their extra columns, and profile those columns."""
    files = validate_files(SalesData(spark, data_dir).table(DELIVERIES_TABLE))
    warehouse = Warehouse(spark, output_dir)

    def write_and_profile(layout: Layout) -> DataFrame:
        stored = warehouse.write(
            delivery_table_name(layout), with_typed_extras(files, layout)
        )
        profile = profile_typed_columns(stored.drop(*layout.columns))
        return profile.select(F.lit(layout.file_name).alias("FileName"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(write_and_profile, layout) for layout in LAYOUTS)
        ),
    )


def _unpivot_columns(df: DataFrame, get_value: Callable[[str], Column]) -> Column:
    """Build a generator expression that emits one row per column: name, type, string value and numeric value."""
    cells = []
    for name, dtype in df.dtypes:
        # Adding zero normalises -0.0 to 0.0, so that equal values have the same string form.
        number = get_value(name) + 0 if dtype in ("bigint", "double") else F.lit(None)
        text = F.coalesce(number.cast("string"), get_value(name).cast("string"))
        cells.append(
            struct_of(
                name=F.lit(name),
                kind=F.lit(dtype),
                text=text,
                number=number.cast("double"),
            )
        )
    return F.inline(F.array(*cells).cast(_CELLS_SCHEMA))
