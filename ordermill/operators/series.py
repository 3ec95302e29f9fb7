"""Gap filling for aggregated time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.scratch import materialize


def fill_date_gaps(
    totals: DataFrame,
    keys: Sequence[str],
    date_column: str,
    interval: str = "1 day",
    last: Column | None = None,
) -> DataFrame:
    """Align every series to a shared date spine, adding rows with null values for missing dates.

    ``totals`` has one row per series and date. The spine runs from the earliest date to ``last``,
    an aggregate over ``totals`` that defaults to the latest date. Later rows are dropped.
    """
    totals = materialize(totals)
    start, end = totals.agg(
        F.min(date_column), F.max(date_column) if last is None else last
    ).first()
    start = F.lit(start).cast("date")
    end = F.lit(end).cast("date")
    date_spine = F.when(
        start <= end, F.sequence(start, end, F.expr(f"INTERVAL {interval}"))
    )
    series_keys = totals.select(*keys).distinct()
    value_columns = [
        name for name in totals.columns if name not in (*keys, date_column)
    ]
    return (
        series_keys.select(*keys, F.explode(date_spine).alias(date_column))
        .unionByName(totals.where(F.col(date_column) <= end), allowMissingColumns=True)
        .groupBy(*keys, date_column)
        .agg(*(F.max(name).alias(name) for name in value_columns))
    )
