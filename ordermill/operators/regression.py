"""Per-group least-squares linear regression over weighted or unweighted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.operators.counted import ROW_WEIGHT, with_row_weight
from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import materialize


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress y on x per group, returning ``points``, ``slope``, ``intercept`` and ``r_squared``.

    The last three are null if x or y is constant.
    """
    return fit_lines_from_moments(compute_moments(df, keys, x, y), keys)


def compute_moments(
    df: DataFrame, keys: Sequence[str], x: str, y: str, **extra_aggregates: Column
) -> DataFrame:
    """Compute the count, means, variances, covariance and min/max of x and y, plus ``extra_aggregates``, per stratum.

    Spark's numerically stable moment aggregates do not support weights, so each group is stratified by row weight.
    """
    return (
        with_row_weight(df)
        .groupBy(*keys, ROW_WEIGHT)
        .agg(
            *alias_columns(
                points=F.sum(ROW_WEIGHT),
                mean_x=F.avg(x),
                mean_y=F.avg(y),
                var_x=F.var_pop(x),
                var_y=F.var_pop(y),
                covariance=F.covar_pop(x, y),
                min_x=F.min(x),
                max_x=F.max(x),
                min_y=F.min(y),
                max_y=F.max(y),
                **extra_aggregates,
            )
        )
    )


def fit_lines_from_moments(strata: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the same model as ``fit_linear_regression`` by pooling ``compute_moments`` output for any strata of each group."""
    strata = materialize(strata.withColumn("_group", F.struct(*keys)))
    group_means = strata.groupBy("_group").agg(
        *alias_columns(centre_x=_pool(F.col("mean_x")), centre_y=_pool(F.col("mean_y")))
    )
    offset_x = F.col("mean_x") - F.col("centre_x")
    offset_y = F.col("mean_y") - F.col("centre_y")
    pooled = (
        skew_join(strata, group_means, "_group")
        .groupBy(*keys)
        .agg(
            *alias_columns(
                points=F.sum("points"),
                mean_x=_pool(F.col("mean_x")),
                mean_y=_pool(F.col("mean_y")),
                var_x=_pool(F.col("var_x") + offset_x * offset_x),
                var_y=_pool(F.col("var_y") + offset_y * offset_y),
                covariance=_pool(F.col("covariance") + offset_x * offset_y),
                varies=(F.min("min_x") < F.max("max_x"))
                & (F.min("min_y") < F.max("max_y")),
            )
        )
    )
    slope = F.when(F.col("varies"), F.try_divide("covariance", "var_x"))
    return pooled.select(
        *keys,
        "points",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        (slope * F.try_divide("covariance", "var_y")).alias("r_squared"),
    )


def _pool(stratum_value: Column) -> Column:
    return F.sum(stratum_value * F.col("points")) / F.sum("points")
