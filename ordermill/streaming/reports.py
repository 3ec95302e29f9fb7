"""The top colour and lead time reports, updated incrementally from each micro-batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.model.layouts import HEADERS, LINES
from ordermill.model.measures import average_lead_time
from ordermill.model.publish import (
    CATEGORY,
    LEAD_TIME,
    join_orders_weighted,
    with_lead_time,
)
from ordermill.model.store import cast_to_layout
from ordermill.operators.counted import (
    collapse_duplicates,
    left_join_weighted,
    weighted_sum,
)
from ordermill.operators.joins import hash_lookup_join
from ordermill.operators.key_set import KeySet
from ordermill.operators.versions import get_latest_changes
from ordermill.plans.revenue.colors import compute_color_totals, select_top_colors
from ordermill.session import run_concurrently
from ordermill.streaming.job import TriggerConfig, StreamJob
from ordermill.streaming.state import BatchLog, Snapshot
from ordermill.task_sizes import small_tasks

TOP_COLOR_TABLE = "top_color_by_year"
LEAD_TIME_TABLE = "lead_time_by_category"

_ORDER_ID = HEADERS.key
_STARTING_BATCH = -1


def stream_top_color_by_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each year's top-revenue colour as order lines arrive.

    Totals are kept for all colours, because product returns can change which one ranks first.
    """
    job = StreamJob(spark, "top_color_by_year", data_dir, output_dir, pace)
    headers = job.data.stored(HEADERS)
    products = job.data.products()
    totals = Snapshot(job, "totals")

    def process_batch(lines: DataFrame, batch_no: int) -> None:
        order_keys, product_keys = run_concurrently(
            spark, (partial(KeySet, lines, key) for key in (_ORDER_ID, "ProductID"))
        )
        orders = join_orders_weighted(
            cast_to_layout(lines, LINES), order_keys.select(headers), "OrderDate"
        )
        increments = compute_color_totals(orders, product_keys.select(products))
        job.warehouse.write(
            TOP_COLOR_TABLE,
            select_top_colors(totals.add_up(batch_no, increments, ["year", "Color"])),
        )

    job.run(job.source(LINES.name), process_batch)
    return job.warehouse.read(TOP_COLOR_TABLE)


def stream_lead_time_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the mean lead time per category as headers are corrected or deleted."""
    job = StreamJob(spark, "lead_time_by_category", data_dir, output_dir, pace)
    job.run(job.source(HEADERS.change_feed), _LeadTimeTracker(job).update)
    return job.warehouse.read(LEAD_TIME_TABLE)


class _LeadTimeTracker:
    """Updates category totals by applying the delta of each header change to every line of its order.

    The state holds each order's line counts per category and the contribution of its header rows
    to each line: the sum (``lead_days``) and count (``measured_lines``) of their lead times.
    """

    def __init__(self, job: StreamJob) -> None:
        self._job = job
        self._contributions = BatchLog(job, "contributions")
        self._order_lines = job.state_table("order_lines")
        initial_totals_table = job.state_table("start")
        if not job.warehouse.exists(initial_totals_table):
            with small_tasks(job.spark, job.data.stored(LINES).count()):
                self._report(
                    job.warehouse.write(initial_totals_table, self._starting_totals())
                )
        self._remembered_rows = job.warehouse.read(self._order_lines).count()
        self._totals = Snapshot(job, "totals", job.warehouse.read(initial_totals_table))

    def update(self, changes: DataFrame, batch_no: int) -> None:
        """Apply the changes in a micro-batch that are newer than any already seen for their order."""
        with small_tasks(self._job.spark, self._remembered_rows):
            self._apply(changes, batch_no)

    def _apply(self, changes: DataFrame, batch_no: int) -> None:
        latest_changes = with_lead_time(
            cast_to_layout(get_latest_changes(changes, _ORDER_ID), HEADERS)
        )
        effective_headers = latest_changes.withColumn(
            LEAD_TIME, F.when(~F.col("IsDeleted"), F.col(LEAD_TIME))
        )
        new_contributions = self._contributions.add(
            batch_no, _contributions(effective_headers)
        )

        affected_keys = KeySet(new_contributions, _ORDER_ID)
        old_contributions = get_latest_changes(
            self._contributions.before(batch_no, affected_keys), _ORDER_ID
        )
        deltas = (
            new_contributions.alias("new")
            .join(old_contributions.alias("old"), _ORDER_ID, "left")
            .where("old.ChangeID IS NULL OR new.ChangeID > old.ChangeID")
            .selectExpr(
                _ORDER_ID,
                "new.lead_days - coalesce(old.lead_days, 0) AS lead_days",
                "new.measured_lines - coalesce(old.measured_lines, 0) AS measured_lines",
            )
        )
        affected_lines = affected_keys.select(
            self._job.warehouse.read(self._order_lines)
        )
        increments = _aggregate_by_category(affected_lines, deltas)
        self._report(self._totals.add_up(batch_no, increments, [CATEGORY]))

    def _starting_totals(self) -> DataFrame:
        data = self._job.data
        categories = data.products().select("ProductID", CATEGORY)
        order_lines = collapse_duplicates(
            left_join_weighted(
                data.stored(LINES), categories, "ProductID", hash_lookup_join
            ),
            _ORDER_ID,
            CATEGORY,
        )
        headers = with_lead_time(data.stored(HEADERS)).withColumn(
            "ChangeID", F.lit(None).cast("long")
        )
        writes = [
            partial(
                self._job.warehouse.write,
                self._order_lines,
                _sort_by_order_id(order_lines),
            ),
            partial(
                self._contributions.add,
                _STARTING_BATCH,
                _sort_by_order_id(_contributions(headers)),
            ),
        ]
        return _aggregate_by_category(*run_concurrently(data.spark, writes))

    def _report(self, totals: DataFrame) -> None:
        report = totals.select(CATEGORY, "measured_lines", average_lead_time())
        self._job.warehouse.write(LEAD_TIME_TABLE, report)


def _contributions(headers: DataFrame) -> DataFrame:
    return headers.groupBy(_ORDER_ID, "ChangeID").agg(
        *alias_columns(
            lead_days=F.zeroifnull(F.sum(LEAD_TIME)), measured_lines=F.count(LEAD_TIME)
        )
    )


def _aggregate_by_category(
    order_lines: DataFrame, contributions: DataFrame
) -> DataFrame:
    sum_exprs = [
        F.zeroifnull(weighted_sum(name)).alias(name)
        for name in ("lead_days", "measured_lines")
    ]
    return (
        hash_lookup_join(order_lines, contributions, _ORDER_ID)
        .groupBy(CATEGORY)
        .agg(*sum_exprs)
    )


def _sort_by_order_id(df: DataFrame) -> DataFrame:
    """Sort by order ID within partitions, so that lookups of recent orders skip most Parquet pages."""
    return df.sortWithinPartitions(_ORDER_ID)
