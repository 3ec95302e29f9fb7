"""Run a sequence of writes against one table and audit each result."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import sum_money
from ordermill.model.layouts import LINES
from ordermill.model.sales import SalesData
from ordermill.sources.warehouse import TableExistsError, Warehouse, WriteMode

_TRIAL_TABLE = "write_mode_trial"
_AUDIT_SCHEMA = (
    "step int, write_mode string, outcome string,"
    " row_count bigint, units bigint, price_total decimal(38,4)"
)


def run_audited_writes(
    warehouse: Warehouse, table: str, writes: Iterable[tuple[WriteMode, DataFrame]]
) -> DataFrame:
    """Write batches of order lines sequentially; return the outcome and table totals after each."""
    aggregations = alias_columns(
        row_count=F.count("*"),
        units=F.zeroifnull(F.sum("OrderQty")),
        price_total=sum_money("UnitPrice"),
    )
    audit_records = []
    for step, (mode, lines) in enumerate(writes, 1):
        try:
            table_df, outcome = warehouse.write(table, lines, mode), "written"
        except TableExistsError:
            table_df, outcome = warehouse.read(table), "refused"
        totals = table_df.agg(*aggregations).first().asDict()
        audit_records.append(
            {"step": step, "write_mode": mode, "outcome": outcome, **totals}
        )
    return warehouse.spark.createDataFrame(
        pa.Table.from_pylist(audit_records), _AUDIT_SCHEMA
    )


def table_write_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check a storage location by writing order lines in fail, append, fail and replace modes."""
    data = SalesData(spark, data_dir)
    lines = data.stored(LINES)
    changed_lines = (
        data.changes(LINES).where(~F.col("IsDeleted")).select(*lines.columns)
    )
    writes = [
        ("fail", lines),
        ("append", changed_lines),
        ("fail", changed_lines),
        ("replace", changed_lines),
    ]
    return run_audited_writes(Warehouse(spark, output_dir), _TRIAL_TABLE, writes)
