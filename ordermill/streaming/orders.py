"""Streaming jobs that maintain the published order lines and the status of each order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.model.layouts import HEADERS, LINES, Layout
from ordermill.model.publish import ORDER_TABLE, join_orders, with_lead_time
from ordermill.model.store import cast_to_layout
from ordermill.operators.key_ranges import build_range_partitioning
from ordermill.operators.key_set import KeySet
from ordermill.operators.merge import replace_keys
from ordermill.plans.changes.merge import republish_orders
from ordermill.plans.refresh.tables import order_partitioning
from ordermill.session import run_concurrently
from ordermill.streaming.job import TriggerConfig, StreamJob
from ordermill.streaming.state import BatchLog, deduplicate_stream

STATUS_TABLE = "order_status"

_ORDER_ID = HEADERS.key
_STATUS_COLUMNS = ("ChangeID", "IsDeleted", "OrderDate", "ShipDate")


def stream_publish_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the published order table as headers and lines arrive in any order.

    Each micro-batch republishes the orders with a new line or header, rewriting only their key ranges.
    The table is shared with the batch jobs, and changes already merged into it are preserved.
    A stream-stream outer join would buffer unmatched lines until the watermark passed and drop late headers.
    """
    job = StreamJob(spark, "publish_orders", data_dir, output_dir, pace)
    logs = {layout: BatchLog(job, layout.name) for layout in (LINES, HEADERS)}

    def append_to_log(batch_df: DataFrame, batch_no: int, layout: Layout) -> DataFrame:
        raw_df = batch_df.where(F.isnotnull(layout.name)).select(f"{layout.name}.*")
        return (
            logs[layout].add(batch_no, cast_to_layout(raw_df, layout)).select(_ORDER_ID)
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        line_order_ids, header_order_ids = run_concurrently(
            spark,
            (partial(append_to_log, batch_df, batch_no, layout) for layout in logs),
        )
        lines = logs[LINES].rows()
        headers = logs[HEADERS].rows()
        if job.warehouse.exists(ORDER_TABLE):
            republish_orders(
                job.warehouse,
                lines,
                headers,
                KeySet(line_order_ids.union(header_order_ids), _ORDER_ID),
            )
        else:
            partitioning = order_partitioning(job.data.table(LINES.name))
            job.warehouse.write(
                ORDER_TABLE, join_orders(lines, headers), partitioning=partitioning
            )

    lines, headers = (
        job.source(layout.name).select(F.struct("*").alias(layout.name))
        for layout in logs
    )
    job.run(lines.unionByName(headers, allowMissingColumns=True), process_batch)
    return job.warehouse.read(ORDER_TABLE)


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track whether each changed order is open, shipped or deleted, from an out-of-order change feed."""
    job = StreamJob(spark, "order_status", data_dir, output_dir, pace)
    summary_log = BatchLog(job, "summaries")

    def process_batch(changes: DataFrame, batch_no: int) -> None:
        change_struct = F.struct(*_STATUS_COLUMNS).alias("newest")
        change_rows = changes.select(
            _ORDER_ID, change_struct, F.lit(1).alias("change_count")
        )
        summaries = summary_log.add(batch_no, _summarize_changes(change_rows))
        if job.warehouse.exists(STATUS_TABLE):
            affected_keys = KeySet(summaries, _ORDER_ID)
            updates = _derive_order_statuses(affected_keys.select(summary_log.rows()))
            replace_keys(
                job.warehouse,
                STATUS_TABLE,
                affected_keys,
                updates,
                lambda: _derive_order_statuses(summary_log.rows()),
            )
        else:
            partitioning = build_range_partitioning(
                job.data.table(HEADERS.change_feed), _ORDER_ID, "order_range"
            )
            job.warehouse.write(
                STATUS_TABLE,
                _derive_order_statuses(summary_log.rows()),
                partitioning=partitioning,
            )

    change_feed = cast_to_layout(job.source(HEADERS.change_feed), HEADERS)
    job.run(
        deduplicate_stream(change_feed.select(_ORDER_ID, *_STATUS_COLUMNS)),
        process_batch,
    )
    return job.warehouse.read(STATUS_TABLE)


def _summarize_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change and the change count per order. The output can be re-aggregated."""
    return changes.groupBy(_ORDER_ID).agg(
        F.max("newest").alias("newest"), F.sum("change_count").alias("change_count")
    )


def _derive_order_statuses(summaries: DataFrame) -> DataFrame:
    latest = F.col("newest")
    status = (
        F.when(latest.IsDeleted, "deleted")
        .when(latest.ShipDate.isNull(), "open")
        .otherwise("shipped")
    )
    date_columns = [
        F.when(~latest.IsDeleted, latest[name]).alias(name)
        for name in ("OrderDate", "ShipDate")
    ]
    return with_lead_time(
        _summarize_changes(summaries).select(
            _ORDER_ID,
            "newest.ChangeID",
            "change_count",
            status.alias("status"),
            *date_columns,
        )
    )
