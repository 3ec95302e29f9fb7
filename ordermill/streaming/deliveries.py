"""Streaming ingestion of CSV files delivered by the branch shops."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import sum_money
from ordermill.model.deliveries import (
    DELIVERIES_TABLE,
    QUARANTINE_TABLE,
    validate_files,
    delivery_table_name,
    find_file_errors,
    find_record_errors,
    sound_records,
)
from ordermill.model.layouts import LAYOUTS, Layout
from ordermill.session import run_concurrently
from ordermill.streaming.job import TriggerConfig, StreamJob

RECEIPT_TABLE = "delivery_receipts"


def stream_ingest_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Load deliveries into typed tables as they arrive, quarantining invalid files and records.

    Returns one receipt per file, with counts computed from the written data.
    """
    job = StreamJob(spark, "ingest_deliveries", data_dir, output_dir, pace)

    def process_batch(deliveries: DataFrame, batch_no: int) -> None:
        files = validate_files(deliveries)
        tables = {
            delivery_table_name(layout): sound_records(files, layout)
            for layout in LAYOUTS
        }
        tables[QUARANTINE_TABLE] = find_record_errors(files).unionByName(
            find_file_errors(files)
        )
        write = partial(job.warehouse.write_batch, batch_no=batch_no)
        *loaded, quarantined = run_concurrently(
            spark, (partial(write, *table) for table in tables.items())
        )
        write(
            RECEIPT_TABLE,
            _build_receipts(files, dict(zip(LAYOUTS, loaded)), quarantined),
        )

    job.run(job.source(DELIVERIES_TABLE), process_batch)
    return job.warehouse.read(RECEIPT_TABLE)


def _build_receipts(
    files: DataFrame, loaded: dict[Layout, DataFrame], quarantined: DataFrame
) -> DataFrame:
    invalid_df = (
        quarantined.where(F.isnotnull("record_no"))
        .select("FileID", "record_no")
        .distinct()
    )
    valid_dfs = [
        df.select(
            "FileID",
            F.lit(True).alias("is_loaded"),
            F.col(layout.control_column).alias("amount"),
        )
        for layout, df in loaded.items()
    ]
    receipt_inputs = [
        files.select("FileID", "FileName", "status"),
        invalid_df,
        *valid_dfs,
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), receipt_inputs)
        .groupBy("FileID")
        .agg(
            F.max("FileName").alias("FileName"),
            F.max("status").alias("status"),
            F.count("is_loaded").alias("loaded_records"),
            F.count("record_no").alias("quarantined_records"),
            sum_money("amount").alias("control_total"),
        )
    )
