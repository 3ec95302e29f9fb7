"""Read and write CSV files with headers, preserving field values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import evaluate_once
from ordermill.functions.csv_text import split_fields
from ordermill.functions.parsing import null_if_missing
from ordermill.sources import files
from ordermill.sources.csv_lines import find_records

MAX_RECORD_LINES = 1_000_000
ROWS_PER_FILE = 2_000_000

_DIALECT_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession, path: str, max_record_lines: int = MAX_RECORD_LINES
) -> DataFrame:
    """Read a CSV file with a header, or a folder of part files with the same header, as string columns.

    Files of any size are split across tasks and parsed with the grammar in ``functions.csv_text``.
    Missing-value tokens become null and short records are padded with nulls; a record with too
    many fields fails the job. Empty and duplicate header fields get position-based names.

    Raises ``ValueError`` if a quote is never closed or its record exceeds ``max_record_lines``.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No CSV file at {path}.")
    headers, records = find_records(spark, path, max_record_lines)
    column_names = deduplicate_column_names(_resolve_common_header(headers, path))
    fields = F.col("fields")
    error_template = (
        "The record of %s that begins with %s has more fields than the header."
    )
    extra_fields_error = F.raise_error(
        F.format_string(error_template, F.lit(path), fields[0])
    )
    return (
        records.select(evaluate_once(split_fields(F.col("record"))).alias("fields"))
        .where(
            F.when(F.size(fields) > len(column_names), extra_fields_error).otherwise(
                True
            )
        )
        .select(
            *(
                null_if_missing(F.get(fields, index)).alias(name)
                for index, name in enumerate(column_names)
            )
        )
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a folder with CSV part files, each with a header, then read them back.

    Nulls are written as empty fields. Sort order is preserved when part files are read in filename
    order, and a small sorted result is written as a single file.
    """
    options = {**_DIALECT_OPTIONS, "header": True, "lineSep": "\n"}
    writer = df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static", **options
    )
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")
    return (
        df.sparkSession.read.schema(df.schema)
        .options(multiLine=True, **options)
        .csv(path)
    )


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Return unique column names, adding a position suffix to empty and case-insensitive duplicate fields."""
    names: dict[str, str] = {}
    for position, field in enumerate(header, 1):
        name = field or f"column_{position}"
        while name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())


def _resolve_common_header(headers: DataFrame, path: str) -> list[str]:
    distinct_headers = headers.select(split_fields(F.col("record"))).distinct().take(2)
    if len(distinct_headers) != 1:
        raise ValueError(
            f"The headers in {path} differ."
            if distinct_headers
            else f"{path} has no header."
        )
    return distinct_headers[0][0]
