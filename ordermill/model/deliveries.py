"""Parsing and validation of CSV deliveries from branch shops, stored as ``(FileID, FileName, FileText)`` rows.

Each file has its own header. Parsing, validation and casting are all narrow transformations, so
no shuffle is needed and a file's records stay in the same partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import (
    evaluate_all_once,
    evaluate_once,
    alias_columns,
    struct_of,
)
from ordermill.functions.csv_text import header_names, split_fields, split_records
from ordermill.functions.parsing import null_if_missing
from ordermill.model.layouts import LAYOUTS, Layout
from ordermill.model.store import faults, cast_to_layout

DELIVERIES_TABLE = "csv_deliveries"
QUARANTINE_TABLE = "quarantine"


def delivery_table_name(layout: Layout) -> str:
    """Return the name of the table that stores a layout's typed delivery records."""
    return f"delivered_{layout.name}"


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's ``header``, ``required`` column names and validation ``status``.

    The status is ``unknown_file``, ``empty``, ``missing_columns`` or ``ok``.
    """
    required_columns = _lookup_by_layout(
        {layout: _literal_array(layout.columns) for layout in LAYOUTS}
    )
    status = (
        F.when(F.isnull("required"), "unknown_file")
        .when(F.isnull("header"), "empty")
        .when(F.size(F.array_except("required", "header")) > 0, "missing_columns")
        .otherwise("ok")
    )
    header = evaluate_once(header_names(F.col("FileText")))
    with_header = deliveries.withColumn("required", required_columns).withColumn(
        "header", header
    )
    return with_header.withColumn("status", status)


def explode_records(files: DataFrame) -> DataFrame:
    """Explode validated files into one row per ``record`` with its ``fields``. The header is ``record_no`` 0."""
    metadata_columns = [name for name in files.columns if name != "FileText"]
    records = F.posexplode(split_records(F.col("FileText"))).alias(
        "record_no", "record"
    )
    return (
        files.select(*metadata_columns, records)
        .withColumn("record_no", F.col("record_no").cast("long"))
        .withColumn("fields", evaluate_once(split_fields(F.col("record"))))
    )


def has_extra_fields() -> Column:
    """Return whether a data record has more fields than its file's header."""
    return F.size("fields") > F.size("header")


def map_fields_to_columns(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the data records with a string column added for each name, resolved by header position.

    Duplicate header names resolve to the first occurrence. Missing columns, missing trailing
    fields and missing-value tokens all become null.
    """
    positions = F.array(
        *(F.array_position("header", name) - 1 for name in column_names)
    ).cast("array<int>")
    values = {
        name: null_if_missing(F.expr(f"get(fields, places[{index}])"))
        for index, name in enumerate(column_names)
    }
    records = explode_records(files.withColumn("places", positions)).where(
        "record_no > 0"
    )
    return records.select("*", evaluate_all_once(**values)).drop("places")


def find_record_errors(files: DataFrame) -> DataFrame:
    """Return one row per validation error in the records of ``ok`` files, including the raw record."""
    strict_columns = [
        name
        for layout in LAYOUTS
        for name, column_type in layout.columns.items()
        if column_type.unreadable
    ]
    records = map_fields_to_columns(
        files.where(F.col("status") == "ok"), list(dict.fromkeys(strict_columns))
    )
    field_count_errors = F.array(
        struct_of(**_record_level_error(F.lit("too_many_fields")))
    )
    value_errors = _lookup_by_layout(
        {layout: faults(records, layout) for layout in LAYOUTS}
    )
    errors = F.when(has_extra_fields(), field_count_errors).otherwise(value_errors)
    return records.select("FileID", "FileName", "record_no", "record", F.inline(errors))


def find_file_errors(files: DataFrame) -> DataFrame:
    """Return one row per invalid file in the ``find_record_errors`` schema, with its status as the reason."""
    return files.where(F.col("status") != "ok").select(
        "FileID",
        "FileName",
        F.lit(None).cast("long").alias("record_no"),
        F.col("FileText").alias("record"),
        *alias_columns(**_record_level_error(F.col("status"))),
    )


def sound_records(
    files: DataFrame, layout: Layout, carry: Sequence[str | Column] = ("FileID",)
) -> DataFrame:
    """Return the valid, typed records from a layout's ``ok`` files.

    ``carry`` lists additional file-level or record-level columns to pass through.
    """
    column_names = [*layout.columns, *layout.optional]
    records = map_fields_to_columns(filter_valid_files(files, layout), column_names)
    valid_records = records.where(
        ~has_extra_fields() & (F.size(faults(records, layout)) == 0)
    )
    return cast_to_layout(valid_records.select(*column_names, *carry), layout)


def filter_valid_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Return the validated files that match the layout and have all its required columns."""
    return files.where(
        (F.col("FileName") == layout.file_name) & (F.col("status") == "ok")
    )


def _record_level_error(reason: Column) -> dict[str, Column]:
    """Build the fields of an error that is not specific to one column."""
    return {
        "column_name": F.lit("*"),
        "reason": reason,
        "raw_value": F.lit(None).cast("string"),
    }


def _lookup_by_layout(values: dict[Layout, Column]) -> Column:
    """Return the value for the layout matching ``FileName``, or null for an unknown file."""
    file_name = F.col("FileName")
    return F.coalesce(
        *(
            F.when(file_name == layout.file_name, value)
            for layout, value in values.items()
        )
    )


def _literal_array(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))
