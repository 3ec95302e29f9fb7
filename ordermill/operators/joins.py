"""Equi-joins that let adaptive query execution (AQE) split a hot key across tasks.

No broadcast hints are used: Spark broadcasts automatically when its statistics show a side is small.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.key_bitmaps import find_unmatched_keys

JoinFunction = Callable[[DataFrame, DataFrame, str], DataFrame]


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on skewed keys, like ``left.join(right, keys, how)``.

    Spark splits a skewed partition only if both sides are shuffled solely for the join. If an
    aggregation on the same key directly precedes or follows the join, Spark reuses the partitioning
    and the hot key stays in one task. Joining on ``greatest(key, key)`` prevents this, because it
    equals the key but the planner treats it as a different expression. Semi joins often directly
    precede another join on the same key, so they use ``least`` to avoid sharing that shuffle too.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = {key: f"_right_{key}" for key in keys}
    wrap_key = F.least if how == "left_semi" else F.greatest
    conditions = [
        wrap_key(key, key) == wrap_key(right_key, right_key)
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join on a key that may be skewed on the left side, but not on the right."""
    return skew_join(left, right, key, "left")


def hash_lookup_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run ``lookup_join`` as a shuffled hash join, regardless of the right side's size.

    Each task holds only its partition of the right side. Left rows are streamed without sorting,
    so they need no buffering, however many share a key.
    """
    return lookup_join(left, right.hint("shuffle_hash"), key)


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join on a non-null integer key that may be skewed on either side.

    Spark cannot split skewed partitions on the right side of a left join. To use an inner join instead,
    the right side is padded with a row of nulls for each unmatched key, found from the key columns alone.
    """
    padded = right.unionByName(
        find_unmatched_keys(left, right, key), allowMissingColumns=True
    )
    return skew_join(left, padded, key)


def suffix_conflicting_columns(
    right: DataFrame, left: DataFrame, key: str, suffix: str
) -> DataFrame:
    """Append ``suffix`` to non-key columns of ``right`` whose names conflict with columns of ``left``."""
    left_names = {name.lower() for name in left.columns if name != key}
    used_names = left_names | {name.lower() for name in right.columns}
    renames = {}
    for name in right.columns:
        if name.lower() in left_names:
            renames[name] = name + suffix
            while renames[name].lower() in used_names:
                renames[name] += suffix
            used_names.add(renames[name].lower())
    return right.withColumnsRenamed(renames)
