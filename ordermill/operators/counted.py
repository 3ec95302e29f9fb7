"""Weighted rows, where a ``ROW_WEIGHT`` column stores how many identical rows each one represents.

Duplicate keys cause join fan-out. Reports need the resulting totals but not the individual rows,
so they collapse duplicates first, multiply the weights, and aggregate with the weighted functions
below. The cost stays linear even if one key appears a million times on both sides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import JoinFunction, lookup_join

ROW_WEIGHT = "_copies"


def with_row_weight(df: DataFrame) -> DataFrame:
    """Add a ``ROW_WEIGHT`` column set to 1, unless it already exists."""
    return (
        df
        if ROW_WEIGHT in df.columns
        else df.withColumn(ROW_WEIGHT, F.lit(1).cast("long"))
    )


def collapse_duplicates(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per distinct combination of ``columns``, summing the row weights."""
    return (
        with_row_weight(df).groupBy(*columns).agg(F.sum(ROW_WEIGHT).alias(ROW_WEIGHT))
    )


def left_join_weighted(
    left: DataFrame, right: DataFrame, key: str, join: JoinFunction = lookup_join
) -> DataFrame:
    """Collapse duplicates on the right side, then left-join and multiply the row weights.

    Pass ``fan_out_join`` if the right side is so wide that a hot key would still have many distinct rows.
    """
    columns = [name for name in right.columns if name != ROW_WEIGHT]
    deduplicated = collapse_duplicates(right, *columns).withColumnRenamed(
        ROW_WEIGHT, "_matches"
    )
    joined = join(with_row_weight(left), deduplicated, key)
    return joined.withColumn(
        ROW_WEIGHT, F.col(ROW_WEIGHT) * F.coalesce("_matches", F.lit(1))
    ).drop("_matches")


def weighted_count(condition: Column | None = None) -> Column:
    """Return the weighted row count, optionally restricted to rows matching ``condition``."""
    weight = (
        F.col(ROW_WEIGHT) if condition is None else F.when(condition, F.col(ROW_WEIGHT))
    )
    return F.zeroifnull(F.sum(weight))


def weighted_sum(value: Column | str) -> Column:
    """Return the weighted sum of ``value``, or null if all values are null."""
    value = F.col(value) if isinstance(value, str) else value
    weight = F.col(ROW_WEIGHT)
    return F.sum(F.when(weight == 1, value).otherwise(value * weight))
