"""Ingest the three exported CSV files into raw tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import column, alias_columns
from ordermill.model.layouts import LAYOUTS, Layout
from ordermill.operators.counted import (
    ROW_WEIGHT,
    collapse_duplicates,
    weighted_count,
    weighted_sum,
)
from ordermill.session import run_concurrently
from ordermill.sources import files
from ordermill.sources.csv_files import read_csv
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse
from ordermill.task_sizes import small_tasks

# Exporters format this timestamp differently, so its length can't be used to validate a load.
_UNMEASURED_COLUMN = "ModifiedDate"


def read_exports(spark: SparkSession, csv_dir: str) -> dict[Layout, DataFrame]:
    """Read the three CSV files with string columns. Fails fast if the directory or a file is missing."""
    if not files.exists(spark, str(csv_dir)):
        raise FileNotFoundError(f"No input folder at {csv_dir}.")
    readers = (
        partial(read_csv, spark, f"{csv_dir}/{layout.file_name}") for layout in LAYOUTS
    )
    return dict(zip(LAYOUTS, run_concurrently(spark, readers)))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return the row, null, distinct value and character counts of each string column."""
    unpivoted = df.unpivot([], list(map(column, df.columns)), "column_name", "value")
    placeholder_rows = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias(ROW_WEIGHT)
    )
    return (
        collapse_duplicates(unpivoted, "column_name", "value")
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *alias_columns(
                row_count=weighted_count(),
                null_count=weighted_count(F.isnull("value")),
                distinct_count=F.count("value"),
                char_count=F.zeroifnull(weighted_sum(F.length("value"))),
            )
        )
    )


def raw_ingest(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the three CSV files into ``raw_`` tables as strings and profile every column."""
    exports = read_exports(spark, csv_dir)
    warehouse = Warehouse(spark, output_dir)
    writers = (
        partial(warehouse.write, layout.raw_table, exports[layout])
        for layout in LAYOUTS
    )
    raw_tables = run_concurrently(spark, writers)
    profiles = [
        profile_text_columns(df).select(
            F.lit(layout.raw_table).alias("table_name"), "*"
        )
        for layout, df in zip(LAYOUTS, raw_tables)
    ]
    char_count = F.when(F.col("column_name") != _UNMEASURED_COLUMN, F.col("char_count"))
    # Keep tasks small because each holds all of its distinct values in memory.
    with small_tasks(spark, sum(df.count() for df in raw_tables)):
        return materialize(
            reduce(DataFrame.unionByName, profiles).withColumn("char_count", char_count)
        )
