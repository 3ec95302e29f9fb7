"""Type casting from the raw layer to the store layer, and validation for strict loads."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import column, struct_of
from ordermill.functions.parsing import null_if_missing
from ordermill.model.layouts import TEXT, EXTRA_COLUMN_TYPES, ColumnType, Layout

LOAD_ERROR_MESSAGE = "A strict column holds a value that cannot be loaded."

_MAX_ERROR_EXAMPLES = 5
_ALWAYS_VALID_TYPES = ("bigint", "timestamp_ntz")


class LoadError(ValueError):
    """Raised when a raw table is missing a required column or contains a value that fails strict validation."""


def cast_to_layout(
    raw_df: DataFrame, layout: Layout, strict: bool = False
) -> DataFrame:
    """Cast the layout's columns and ``ModifiedDate`` by name, keeping all rows. Unparseable values become null.

    Other columns pass through, except that missing-value tokens in string columns become null.
    If ``strict``, evaluating a value that fails validation fails the job with ``LOAD_ERROR_MESSAGE``.
    """
    validate_columns(raw_df, layout)
    column_types = {**EXTRA_COLUMN_TYPES, **layout.columns}
    columns = []
    for name, source_type in raw_df.dtypes:
        column_type = column_types.get(name, TEXT if source_type == "string" else None)
        value = (
            _cast_column(name, source_type, column_type)
            if column_type
            else column(name)
        )
        if strict and column_type and column_type.unreadable:
            null_is_error = (
                F.lit(column_type.required)
                | null_if_missing(column(name).cast("string")).isNotNull()
            )
            value = F.coalesce(
                value, F.when(null_is_error, F.raise_error(LOAD_ERROR_MESSAGE))
            )
        columns.append(value.alias(name))
    return raw_df.select(*columns)


def faults(raw_df: DataFrame, layout: Layout) -> Column:
    """Return an array of ``(column_name, reason, raw_value)`` structs, one per validation error in a raw row."""
    source_types = dict(raw_df.dtypes)
    errors = []
    for name, column_type in layout.columns.items():
        if column_type.unreadable:
            raw_value = null_if_missing(column(name).cast("string"))
            is_null = _cast_column(name, source_types[name], column_type).isNull()
            reason = F.when(raw_value.isNull(), "missing").otherwise(
                column_type.unreadable
            )
            error = struct_of(
                column_name=F.lit(name), reason=reason, raw_value=raw_value
            )
            errors.append(
                F.when(
                    (
                        is_null
                        if column_type.required
                        else raw_value.isNotNull() & is_null
                    ),
                    error,
                )
            )
    # array_compact is excluded from whole-stage codegen, where these parsers would generate a method too large to compile.
    return F.array_compact(F.array(*errors))


def validate_columns(raw_df: DataFrame, layout: Layout) -> None:
    """Raise ``LoadError`` if any of the layout's required columns is missing. Names are case-sensitive."""
    missing = [name for name in layout.columns if name not in raw_df.columns]
    if missing:
        raise LoadError(f"{layout.name} lacks the columns {', '.join(missing)}.")


def validate_rows(raw_df: DataFrame, layout: Layout) -> None:
    """Raise ``LoadError`` with examples if any row fails validation. Only the strict columns are read."""
    validate_columns(raw_df, layout)
    examples = (
        raw_df.select(F.inline(faults(raw_df, layout)))
        .orderBy("column_name", "raw_value")
        .take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = "; ".join(
            f"{name} {value!r} ({reason})" for name, reason, value in examples
        )
        raise LoadError(
            f"{layout.name} has values that cannot be loaded, such as: {details}."
        )


@cache
def _cast_column(name: str, given_type: str, kind: ColumnType) -> Column:
    if given_type == kind.spark_type and given_type in _ALWAYS_VALID_TYPES:
        return column(name)
    return kind.parse(column(name).cast("string"))
