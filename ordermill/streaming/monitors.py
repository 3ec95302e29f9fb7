"""Streaming monitors for sliding-window revenue and late-arriving changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.model.layouts import LINES
from ordermill.model.measures import revenue, sum_by_product_attributes
from ordermill.model.publish import with_extended_price
from ordermill.model.store import cast_to_layout
from ordermill.operators.counted import weighted_count
from ordermill.operators.key_set import KeySet
from ordermill.streaming.job import TriggerConfig, StreamJob
from ordermill.streaming.state import BatchLog, Snapshot, deduplicate_stream

SLIDING_REVENUE_TABLE = "sliding_revenue"
LATE_CHANGE_TABLE = "late_changes"


def stream_sliding_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track revenue per colour over seven-day ``ModifiedDate`` windows that slide daily at midnight.

    Redelivered lines are deduplicated no matter how late they arrive. This needs state as large as
    the line table, so it is kept in a Parquet log rather than the state store. Lines are
    pre-aggregated by day before being expanded into their seven windows.
    """
    job = StreamJob(spark, "sliding_revenue", data_dir, output_dir, pace)
    products = job.data.products()
    line_log = BatchLog(job, "lines")
    totals = Snapshot(job, "daily_totals")
    measures = {"line_count": weighted_count(), "revenue": revenue()}

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_lines = line_log.add_unseen(batch_no, batch_df, LINES.key)
        priced_lines = with_extended_price(cast_to_layout(new_lines, LINES))
        day = F.to_date("ModifiedDate").alias("day")
        sold_products = KeySet(new_lines, "ProductID").select(products)
        daily_increments = sum_by_product_attributes(
            priced_lines, sold_products, [day], ["Color"], measures
        )
        window_totals = (
            totals.add_up(batch_no, daily_increments, ["day", "Color"])
            .groupBy(
                F.window(F.col("day").cast("timestamp_ntz"), "7 days", "1 day"), "Color"
            )
            .agg(*(F.sum(name).alias(name) for name in measures))
            .selectExpr(
                "window.start AS window_start",
                "Color",
                "window.end AS window_end",
                *measures,
            )
        )
        job.warehouse.write(SLIDING_REVENUE_TABLE, window_totals)

    job.run(job.source(LINES.name).where(F.isnotnull("ModifiedDate")), process_batch)
    return job.warehouse.read(SLIDING_REVENUE_TABLE)


def stream_late_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    allowed_hours: int = 48,
) -> DataFrame:
    """Count distinct, redelivered and late-arriving order line changes per day."""
    job = StreamJob(spark, "late_changes", data_dir, output_dir, pace)
    totals = Snapshot(job, "daily_totals")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        is_first = F.col("is_first")
        delay = F.col("delay")
        increments = batch_df.select(
            "change_day",
            is_first.cast("long").alias("change_count"),
            (is_first & (delay > timedelta(hours=allowed_hours)))
            .cast("long")
            .alias("late_count"),
            F.when(is_first, -1).otherwise(1).alias("redelivered_count"),
            F.floor(delay.cast("decimal(20,6)"))
            .cast("long")
            .alias("max_delay_seconds"),
        )
        daily_totals = (
            totals.extended(batch_no, increments)
            .groupBy("change_day")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("change_count", "late_count", "redelivered_count")
                ),
                F.max("max_delay_seconds").alias("max_delay_seconds"),
            )
        )
        job.warehouse.write(LATE_CHANGE_TABLE, totals.save(batch_no, daily_totals))

    # Emit one row per delivery, plus an extra row flagged is_first for each change's first delivery.
    deliveries = job.source(LINES.change_feed).selectExpr(
        "ChangeID",
        "to_date(ModifiedDate) AS change_day",
        "ReceivedAt - ModifiedDate AS delay",
    )
    first_deliveries = deduplicate_stream(deliveries).withColumn(
        "is_first", F.lit(True)
    )
    job.run(
        first_deliveries.unionByName(deliveries.withColumn("is_first", F.lit(False))),
        process_batch,
    )
    return job.warehouse.read(LATE_CHANGE_TABLE)
