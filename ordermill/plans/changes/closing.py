"""Point-in-time revenue at each month-end close, accounting for late-arriving corrections.

Each version of a line or header is valid for an interval of closes. A joined row is valid where the
line and header intervals overlap, so it contributes only to the closes in that intersection.
The tables are therefore joined once, regardless of the number of closes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import coalesce_money
from ordermill.model.layouts import HEADERS, LINES
from ordermill.model.publish import EXTENDED_PRICE, with_extended_price
from ordermill.model.sales import SalesData
from ordermill.operators.joins import lookup_join
from ordermill.operators.ranking import top_n_per_group

# Month indexes start at year 0, so these sentinels fall before and after every valid month.
_ALWAYS, _NEVER = -1, 12 * 10_000


def build_versions_by_close(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return the original and changed row versions, each valid for the closes in ``[since, until)``."""
    dated_changes = changes.withColumn("since", _month_index("ReceivedAt"))
    first_changes = dated_changes.groupBy(key).agg(F.min("since").alias("until"))
    original_versions = lookup_join(df, first_changes, key).withColumn(
        "since", F.lit(_ALWAYS)
    )

    # Changes are deduplicated to one row per key and month, so window partitions stay small.
    window = Window.partitionBy(key).orderBy("since")
    changed_versions = (
        top_n_per_group(dated_changes, [key, "since"], [F.desc("ChangeID")])
        .withColumn("deciding", F.max("ChangeID").over(window))
        .where("ChangeID = deciding")
        .withColumn("until", F.lead("since").over(window))
        .where(~F.col("IsDeleted"))
    )
    return original_versions.unionByName(
        changed_versions.select(*original_versions.columns)
    ).fillna({"until": _NEVER})


def compute_monthly_closes(
    lines: DataFrame, headers: DataFrame, first_close: int, last_close: int
) -> DataFrame:
    """Compute line count, revenue and restatement per close, for each order month up to that close.

    ``lines`` and ``headers`` are versioned rows from ``build_versions_by_close``.
    """
    version_keys = [HEADERS.key, "since", "until"]
    order_totals = (
        with_extended_price(lines)
        .groupBy(*version_keys)
        .agg(*alias_columns(lines=F.count("*"), value=F.sum(EXTENDED_PRICE)))
    )
    header_counts = (
        headers.where(F.isnotnull("OrderDate"))
        .groupBy(*version_keys, _month_index("OrderDate").alias("month"))
        .count()
    )
    overlap = alias_columns(
        since=F.greatest("l.since", "h.since"), until=F.least("l.until", "h.until")
    )
    totals = (
        order_totals.alias("l")
        .join(header_counts.alias("h"), HEADERS.key)
        .groupBy("month", *overlap)
        .agg(
            *(
                F.sum(F.col(name) * F.col("count")).alias(name)
                for name in ("lines", "value")
            )
        )
    )

    def sum_as_of(close: Column, measure: str) -> Column:
        return F.sum(
            F.when((F.col("since") <= close) & (close < F.col("until")), F.col(measure))
        )

    close, month = F.col("close"), F.col("month")
    return (
        totals.withColumn(
            "close", F.explode(F.sequence(F.lit(first_close), F.lit(last_close)))
        )
        .where(month <= close)
        .groupBy(close, month)
        .agg(
            *alias_columns(
                lines=sum_as_of(close, "lines"),
                lines_before=sum_as_of(close - 1, "lines"),
            ),
            *alias_columns(
                revenue=coalesce_money(sum_as_of(close, "value")),
                before=coalesce_money(sum_as_of(close - 1, "value")),
            ),
        )
        .where(F.isnotnull("lines") | F.isnotnull("lines_before"))
        .select(
            *alias_columns(
                close_month=_month_start(close),
                order_month=_month_start(month),
                line_count=F.zeroifnull("lines"),
            ),
            "revenue",
            F.when(month < close, F.col("revenue") - F.col("before")).alias(
                "restatement"
            ),
        )
    )


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct monthly revenue as of each month-end close, with restatements from late-arriving corrections."""
    data = SalesData(spark, data_dir)
    received_times = (
        data.changes(LINES)
        .select("ReceivedAt")
        .union(data.changes(HEADERS).select("ReceivedAt"))
    )
    close_range = (
        received_times.agg(
            F.min(_month_index("ReceivedAt")), F.max(_month_index("ReceivedAt"))
        )
        .fillna(_ALWAYS)
        .first()
    )
    lines = data.stored(LINES).select(*LINES.columns)
    headers = data.stored(HEADERS).select(HEADERS.key, "OrderDate")
    return compute_monthly_closes(
        build_versions_by_close(lines, data.changes(LINES), LINES.key),
        build_versions_by_close(headers, data.changes(HEADERS), HEADERS.key),
        *close_range,
    )


def _month_index(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column) - 1


def _month_start(month_index: Column) -> Column:
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))
