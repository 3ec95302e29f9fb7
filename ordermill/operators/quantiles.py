"""Per-group quantiles over weighted or unweighted rows. Null values are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.counted import ROW_WEIGHT, collapse_duplicates, with_row_weight
from ordermill.operators.running import scan_groups

_SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 5000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``value_count`` and each named percentile p, the value at rank ceil(pn/100), per group.

    Duplicate values are pre-aggregated before the shuffle, and large groups are ranked across multiple tasks.
    """
    histogram = collapse_duplicates(
        df.where(F.isnotnull(value_column)), *keys, value_column
    )
    running_totals = scan_groups(histogram, keys, [value_column], sums=[ROW_WEIGHT])
    cumulative_weight = F.col(f"{ROW_WEIGHT}_before") + F.col(ROW_WEIGHT)
    total_weight = F.col(f"{ROW_WEIGHT}_total")
    return running_totals.groupBy(*keys).agg(
        F.sum(ROW_WEIGHT).alias("value_count"),
        *_quantile_aggregates(
            percentiles, value_column, cumulative_weight, total_weight
        ),
    )


def histogram_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact quantiles, plus the aggregates in ``also``, for a histogram with few rows per group."""
    weight = F.when(F.isnotnull(value_column), F.col(ROW_WEIGHT))
    window = Window.partitionBy(*keys)
    running_totals = histogram.withColumns(
        {
            "_reached": F.sum(weight).over(window.orderBy(value_column)),
            "_size": F.sum(weight).over(window),
        }
    )
    return running_totals.groupBy(*keys).agg(
        *also,
        *_quantile_aggregates(
            percentiles, value_column, F.col("_reached"), F.col("_size")
        ),
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Approximate ``exact_quantiles`` within 0.1% rank error, in one pass that shuffles only sketches.

    Spark's sketch does not support weights, so one sketch is built per group and row weight.
    Evenly spaced points from these are then merged, each weighted by its sketch's share of the total.
    """
    midpoints = ", ".join(
        f"{(i + 0.5) / _SKETCH_POINTS}D" for i in range(_SKETCH_POINTS)
    )
    points = F.percentile_approx(
        value_column, F.expr(f"array({midpoints})"), _SKETCH_ACCURACY
    )
    weight = F.count(value_column) * F.col(ROW_WEIGHT)
    sketches = (
        with_row_weight(df)
        .groupBy(*keys, ROW_WEIGHT)
        .agg(weight.alias("_weight"), points.alias("_points"))
    )
    merged = sketches.select(
        *keys,
        F.col("_weight").alias(ROW_WEIGHT),
        F.explode("_points").alias(value_column),
    )
    value_count = F.expr(f"sum({ROW_WEIGHT}) div {_SKETCH_POINTS}").alias("value_count")
    return histogram_quantiles(
        merged, keys, value_column, percentiles, also=[value_count]
    )


def _quantile_aggregates(
    percentiles: Mapping[str, int],
    value_column: str,
    cumulative_weight: Column,
    total_weight: Column,
) -> list[Column]:
    return [
        F.min(
            F.when(
                cumulative_weight * 100 >= total_weight * percentile,
                F.col(value_column),
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
