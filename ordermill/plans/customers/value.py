"""Customer RFM (recency, frequency, monetary) scoring, segmentation and cohort retention."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns, struct_of
from ordermill.functions.dates import month_start, calendar_months_between
from ordermill.functions.money import safe_divide, sum_money
from ordermill.model.layouts import HEADERS, LINES
from ordermill.model.measures import sum_by_order
from ordermill.model.sales import SalesData
from ordermill.operators.quantiles import exact_quantiles
from ordermill.sources.scratch import materialize

_QUINTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}


def get_dated_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the header columns and ``revenue`` of orders that have a date and at least one line."""
    return sum_by_order(lines, headers).where(F.isnotnull("OrderDate"))


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency in days (relative to the latest order overall), order count and revenue per customer."""
    customers = materialize(
        orders.groupBy("CustomerID").agg(
            F.max(F.to_date("OrderDate")).alias("last_day"),
            F.count("*").alias("order_count"),
            sum_money("revenue").alias("revenue"),
        )
    )
    recency = F.date_diff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        "CustomerID", recency.alias("recency_days"), "order_count", "revenue"
    )


def score_customers(rfm_metrics: DataFrame) -> DataFrame:
    """Add recency, frequency and revenue quintile scores from 1 (worst) to 5 (best).

    A score increases by one for each quintile threshold that the metric strictly outperforms.
    Comparing against these twelve exact thresholds avoids ranking customers and joining the ranks back.
    """
    metric_exprs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("revenue"),
    }
    unpivoted = rfm_metrics.select(*alias_columns(**metric_exprs)).unpivot(
        [], list(metric_exprs), "score", "merit"
    )
    thresholds = {
        row.score: row
        for row in exact_quantiles(unpivoted, ["score"], "merit", _QUINTILES).collect()
    }
    scores = dict.fromkeys(metric_exprs, F.lit(1))
    for score, row in thresholds.items():
        scores[score] += sum(
            (metric_exprs[score] > row[quintile]).cast("int") for quintile in _QUINTILES
        )
    return rfm_metrics.withColumns(scores)


def segment_customers(
    rfm_metrics: DataFrame, segments: int, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM metrics."""
    source_columns = {
        "recency_z": "recency_days",
        "frequency_z": "order_count",
        "revenue_z": "revenue",
    }
    log_metrics = {
        name: F.log1p(F.greatest(source, F.lit(0)))
        for name, source in source_columns.items()
    }
    metric_stats = rfm_metrics.agg(
        *(
            struct_of(
                mean=F.avg(metric),
                deviation=F.stddev_pop(metric),
                varies=F.min(metric) < F.max(metric),
            )
            for metric in log_metrics.values()
        )
    ).first()
    scaled = rfm_metrics.select(
        "CustomerID",
        *(
            (
                (metric - stats.mean) / stats.deviation if stats.varies else F.lit(0.0)
            ).alias(name)
            for (name, metric), stats in zip(log_metrics.items(), metric_stats)
        ),
    )
    if not any(stats.varies for stats in metric_stats):
        return scaled.withColumn("segment", F.lit(0))
    assembled = VectorAssembler(
        inputCols=list(source_columns), outputCol="features"
    ).transform(scaled)
    k_means = KMeans(
        k=segments, predictionCol="segment", maxIter=50, tol=0.01, seed=seed
    )
    return k_means.fit(assembled).transform(assembled).drop("features")


def compute_cohort_activity(orders: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by first-order month and months elapsed.

    Orders are pre-aggregated to one row per customer and month, which limits skew from high-volume customers.
    """
    monthly = orders.groupBy("CustomerID", month_start("OrderDate").alias("month")).agg(
        F.sum("revenue").alias("revenue")
    )
    months_since = calendar_months_between(F.col("cohort_month"), F.col("month")).alias(
        "months_since"
    )
    activity = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("CustomerID"))
        )
        .groupBy("cohort_month", months_since)
        .agg(
            *alias_columns(active_customers=F.count("*"), revenue=sum_money("revenue"))
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide(F.col("active_customers"), cohort_size).alias("retention"),
        "revenue",
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer by recency, frequency and monetary value."""
    return score_customers(compute_rfm_metrics(_load_dated_orders(spark, data_dir)))


def customer_segments(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster customers into segments by recency, order count and revenue."""
    return segment_customers(
        compute_rfm_metrics(_load_dated_orders(spark, data_dir)), segments
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and revenue for customer cohorts defined by first-order month."""
    return compute_cohort_activity(_load_dated_orders(spark, data_dir))


def _load_dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    data = SalesData(spark, data_dir)
    return get_dated_orders(data.current(LINES), data.current(HEADERS))
