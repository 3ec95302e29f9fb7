"""Forecast monthly demand per category using a linear trend with multiplicative seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.dates import month_start, calendar_months_between
from ordermill.model.measures import sum_by_product_attributes
from ordermill.model.publish import CATEGORY
from ordermill.model.sales import SalesData
from ordermill.operators.counted import weighted_sum
from ordermill.operators.series import fill_date_gaps

TREND_MONTHS = 18
OUTLIER_FACTOR = 2.0

# Controls how steeply the slope and outlier weights decay around the two thresholds above.
_WEIGHT_DECAY_EXPONENT = 6


def compute_monthly_demand(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sum ``units`` ordered per category and ``order_month``, excluding returns and undated lines."""
    sales = orders.where("OrderDate IS NOT NULL AND OrderQty > 0")
    month = month_start("OrderDate").alias("order_month")
    return sum_by_product_attributes(
        sales, products, [month], [CATEGORY], {"units": weighted_sum("OrderQty")}
    )


def forecast_demand(
    demand: DataFrame,
    cutoff: date,
    months: int,
    trend_months: int = TREND_MONTHS,
    one_off_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Forecast ``compute_monthly_demand`` output from the cutoff month on, fitting only on the full prior history.

    Seasonal factors are estimated from an initial trend, then the final trend is fitted to
    deseasonalised demand. Each factor averages the category's own factor with the global one, which
    stabilises small categories. Actual units and the unweighted historical mean are included for comparison.

    The slope of a short history mostly reflects seasonality, so it is shrunk: by half at
    ``trend_months``. A month far above the others is likely an outlier, so it is down-weighted: by half at
    ``one_off_factor`` times the category's 95th percentile. Both weights decay smoothly.
    """
    cutoff_month = month_start(F.lit(cutoff))
    series = (
        fill_date_gaps(
            demand,
            [CATEGORY],
            "order_month",
            "1 month",
            F.add_months(cutoff_month, months - 1),
        )
        .fillna(0, ["units"])
        .withColumn(
            "month_no", calendar_months_between(cutoff_month, F.col("order_month"))
        )
        .withColumn("known", F.when(F.col("month_no") < 0, F.col("units")))
        .withColumn("baseline_units", F.avg("known").over(Window.partitionBy(CATEGORY)))
        .where("baseline_units > 0")
    )
    p95_units = F.percentile_approx(F.nullif("known", F.lit(0)), 0.95).over(
        Window.partitionBy(CATEGORY)
    )
    fitted = (
        series.withColumn(
            "weight", _decay_weight(F.col("known") / (p95_units * one_off_factor))
        )
        .withColumn("rough_trend", _fit_trend(F.col("known"), trend_months))
        .withColumn("season", (_seasonal_factor() + _seasonal_factor(CATEGORY)) / 2)
        .withColumn("trend", _fit_trend(F.col("known") / F.col("season"), trend_months))
    )
    return fitted.where("month_no >= 0").select(
        CATEGORY,
        "order_month",
        F.col("units").alias("actual_units"),
        "baseline_units",
        (F.col("trend") * F.col("season")).alias("forecast_units"),
    )


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    months: int = 6,
    trend_months: int = TREND_MONTHS,
    one_off_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Forecast each category's monthly units from trend and seasonality, alongside the actuals.

    The slope is halved for a history of ``trend_months``. A month at ``one_off_factor`` times the
    category's 95th percentile gets half weight.
    """
    data = SalesData(spark, data_dir)
    demand = compute_monthly_demand(data.counted_orders("OrderDate"), data.products())
    return forecast_demand(demand, cutoff, months, trend_months, one_off_factor)


def _decay_weight(ratio: Column) -> Column:
    """Return a weight that is near 1 for small ratios, 0.5 at a ratio of 1 and near 0 for large ratios."""
    return 1 / (1 + F.pow(ratio, _WEIGHT_DECAY_EXPONENT))


def _fit_trend(observed: Column, trend_months: int) -> Column:
    """Fit a weighted least-squares trend to each category's history, with slope shrinkage and a floor of 0."""
    category_window = Window.partitionBy(CATEGORY)
    month_no = F.col("month_no")
    weight = F.col("weight")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value).over(category_window) / F.sum(weight).over(
            category_window
        )

    covariance = weighted_mean(observed * month_no) - weighted_mean(
        observed
    ) * weighted_mean(month_no)
    slope = F.zeroifnull(
        F.try_divide(
            covariance,
            weighted_mean(month_no * month_no) - weighted_mean(month_no) ** 2,
        )
    )
    slope_weight = _decay_weight(trend_months / F.count(observed).over(category_window))
    return F.greatest(
        weighted_mean(observed)
        + slope_weight * slope * (month_no - weighted_mean(month_no)),
        F.lit(0.0),
    )


def _seasonal_factor(*partition_columns: str) -> Column:
    """Return the weighted ratio of observed units to the initial trend per calendar month, across all years."""
    month_window = Window.partitionBy(F.month("order_month"), *partition_columns)
    observed, expected = (
        F.sum(F.col("weight") * F.col(name)).over(month_window)
        for name in ("known", "rough_trend")
    )
    # Add-one smoothing keeps the factor finite and makes it 1 for a month with no history.
    return (F.zeroifnull(observed) + 1) / (F.zeroifnull(expected) + 1)
