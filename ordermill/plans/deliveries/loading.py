"""Load delivered CSV files without letting invalid records fail the load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.model.deliveries import (
    DELIVERIES_TABLE,
    QUARANTINE_TABLE,
    validate_files,
    delivery_table_name,
    find_record_errors,
    sound_records,
)
from ordermill.model.layouts import LAYOUTS, LINES
from ordermill.model.sales import SalesData
from ordermill.plans.refresh.tables import write_store_table
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import BY_BATCH, Warehouse


def load_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Overwrite the quarantine table and one typed table per layout; return the quarantine table.

    Every record in a file with all required columns is either loaded or quarantined.
    """
    files = validate_files(deliveries)
    tables = {
        delivery_table_name(layout): sound_records(files, layout) for layout in LAYOUTS
    }
    tables[QUARANTINE_TABLE] = find_record_errors(files)
    run_concurrently(
        warehouse.spark, (partial(warehouse.write, *table) for table in tables.items())
    )
    return warehouse.read(QUARANTINE_TABLE)


def append_new_lines(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Append valid records from new order line files to the stored line table.

    Files are identified by content hash, so re-sent files are skipped. Each row stores its file's
    digest, and all rows from a file are written to one Parquet part. After an interrupted run, a file
    is therefore either fully loaded and recognised as such, or not loaded at all.
    """
    line_files = deliveries.where(F.col("FileName") == LINES.file_name)
    new_files = line_files.groupBy(F.sha2("FileText", 256).alias("FileDigest")).agg(
        F.min("FileID").alias("FileID")
    )
    loaded_lines = warehouse.read(LINES.store_table, F.col(BY_BATCH.column) > 0)
    if "FileDigest" in loaded_lines.columns:
        new_files = new_files.join(
            loaded_lines.select("FileDigest").distinct(), "FileDigest", "left_anti"
        )
    files = validate_files(line_files.join(materialize(new_files), "FileID"))
    new_lines = sound_records(files, LINES, carry=("FileID", "FileDigest"))
    warehouse.write_batch(LINES.store_table, new_lines)


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deliveries into typed tables, quarantining records that a strict load would reject, with reasons."""
    deliveries = SalesData(spark, data_dir).table(DELIVERIES_TABLE)
    quarantine = load_deliveries(Warehouse(spark, output_dir), deliveries)
    return quarantine.select(
        "FileID", "record_no", "column_name", "reason", "raw_value"
    )


def append_delivered_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly delivered order lines to the stored line table, loading each file only once."""
    data = SalesData(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(LINES.store_table):
        write_store_table(warehouse, data.table(LINES.name), LINES)
    append_new_lines(warehouse, data.table(DELIVERIES_TABLE))
    return warehouse.read(LINES.store_table).select(*LINES.columns, "FileID")
