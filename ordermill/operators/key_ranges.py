"""Key-range partitioning, so that a change rewrites only the range containing its key."""

import math
import statistics
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import fan_out_join
from ordermill.sources.warehouse import Partitioning
from ordermill.task_sizes import ROWS_PER_TASK

MAX_ROWS_PER_RANGE = 4_000_000

_MIN_KEYS_PER_RANGE = 256
_MIN_RANGE_IDS = 1024
_QUANTILES = 16
_SKEW_FACTOR = 4
_RANGE = "_key_range"
_RIGHT_RANGE = "_right_key_range"
_RIGHT_KEY = "_right_key"


def build_range_partitioning(
    sample: DataFrame, key: str, partition_column: str
) -> Partitioning:
    """Build equal-width range partitions on a non-null integer key, sized for the keys in ``sample``.

    The number of ranges and the rows per range both grow with the square root of the row count, until
    a range reaches ``MAX_ROWS_PER_RANGE``. The width is based on the median key density, so hot keys
    and outliers don't distort it, and new keys create new ranges. Range IDs wrap around well above
    the expected count, which bounds the number of partitions even for sparse keys.
    """
    probabilities = [i / _QUANTILES for i in range(_QUANTILES + 1)]
    row_count, quantiles = sample.agg(
        F.count("*"), F.percentile_approx(key, probabilities, 10 * _QUANTILES)
    ).first()
    n_ranges = _range_count(row_count)
    gaps = [high - low for low, high in pairwise(quantiles or []) if high > low]
    width = max(
        statistics.median_low(gaps or [0]) * _QUANTILES // n_ranges, _MIN_KEYS_PER_RANGE
    )
    key_range = (
        f"pmod({key} div {min(width, 1 << 62)}, {max(4 * n_ranges, _MIN_RANGE_IDS)})"
    )
    return Partitioning(partition_column, key_range, key_range)


def subpartition_ranges(
    ranges: Partitioning, subpartition_expr: str, n_parts: int
) -> Partitioning:
    """Split each key range by ``subpartition_expr``, a SQL expression for an integer in ``[0, n_parts)``."""
    return Partitioning(
        ranges.column,
        f"{ranges.key_range} * {n_parts} + {subpartition_expr}",
        ranges.key_range,
        n_parts,
    )


def join_by_ranges(
    left: DataFrame, right: DataFrame, key: str, ranges: Partitioning
) -> DataFrame:
    """Return the same rows as ``fan_out_join``, distributed to match the target table's key ranges.

    Both sides are shuffled by range, so the task that joins a range can also write it. A skewed range
    (several times its expected size, e.g. due to a hot key) is joined by key and then rebalanced.
    """
    left, right = (
        side.withColumn(_RANGE, F.expr(ranges.key_range).cast("int"))
        for side in (left, right)
    )
    range_sizes = dict(
        left.select(_RANGE)
        .union(right.select(_RANGE))
        .dropna()
        .groupBy(_RANGE)
        .count()
        .collect()
    )
    row_count = sum(range_sizes.values())
    skew_threshold = max(
        _SKEW_FACTOR * row_count // _range_count(row_count), ROWS_PER_TASK
    )
    skewed_ranges = [
        range_id for range_id, size in range_sizes.items() if size > skew_threshold
    ]
    is_skewed = F.col(_RANGE).isin(skewed_ranges)

    n_tasks = max(
        math.ceil(row_count / ROWS_PER_TASK),
        left.sparkSession.sparkContext.defaultParallelism,
    )
    left_by_range, right_by_range = (
        side.where(F.isnotnull(_RANGE) & ~is_skewed).repartitionById(
            min(n_tasks, len(range_sizes) or 1), _RANGE
        )
        for side in (left, right)
    )
    right_by_range = right_by_range.withColumnsRenamed(
        {_RANGE: _RIGHT_RANGE, key: _RIGHT_KEY}
    )
    join_condition = [
        F.col(_RANGE) == F.col(_RIGHT_RANGE),
        F.col(key) == F.col(_RIGHT_KEY),
    ]
    joined = left_by_range.join(right_by_range, join_condition, "left").drop(
        _RIGHT_RANGE, _RIGHT_KEY
    )
    if skewed_ranges:
        skewed_joined = fan_out_join(
            left.where(is_skewed), right.where(is_skewed).drop(_RANGE), key
        )
        joined = joined.union(skewed_joined.hint("rebalance", _RANGE))
    return joined.drop(_RANGE)


def _range_count(row_count: int) -> int:
    return max(
        math.ceil(row_count / MAX_ROWS_PER_RANGE), math.isqrt(row_count) // 32, 8
    )
