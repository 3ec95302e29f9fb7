"""Predict an order's lead time from features available when it is placed."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.model.layouts import LINES, PRODUCTS
from ordermill.model.publish import CATEGORY, LEAD_TIME, SUBCATEGORY
from ordermill.model.sales import MONTH_ONLY, SalesData
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

_RIDGE_PENALTY = 0.001


def build_order_attributes(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per header with its date, lead time, channel, order size and product flags."""
    is_bike = (F.col(CATEGORY) == "Bikes") | F.col(SUBCATEGORY).endswith("Bikes")
    product_flags = products.groupBy("ProductID").agg(
        F.max(is_bike).alias("is_bike"), F.max("MakeFlag").alias("is_made")
    )
    order_stats = (
        lookup_join(lines, product_flags, "ProductID")
        .groupBy("SalesOrderID")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.greatest("OrderQty", F.lit(0.0))).alias("units"),
            F.max("is_bike").alias("has_bike"),
            F.max("is_made").alias("has_made"),
        )
    )
    is_dealer = ~F.col("OnlineOrderFlag") | F.isnotnull("SalesPersonID")
    header_attributes = headers.select(
        "SalesOrderID", "OrderDate", LEAD_TIME, is_dealer.alias("is_dealer")
    )
    return header_attributes.join(order_stats, "SalesOrderID", "left")


def predict_lead_times(
    headers: DataFrame, lines: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``predicted_days`` for each order with a full date, training on orders placed before ``cutoff``.

    The model is a ridge regression on ln(1 + days), solved in one pass. The log transform limits the
    influence of very late outliers, so the prediction is a typical rather than a mean lead time.
    """
    split = (
        F.when(F.isnull(LEAD_TIME) | (F.col(LEAD_TIME) < 0), "unlabeled")
        .when(F.to_date("OrderDate") < cutoff, "train")
        .otherwise("test")
    )
    full_date_headers = headers.where(F.isnotnull("OrderDate") & ~F.col(MONTH_ONLY))
    orders = materialize(
        build_order_attributes(full_date_headers, lines, products).withColumn(
            "split", split
        )
    )
    assembled = _with_features(orders)
    train_df = assembled.where("split = 'train'").withColumn(
        "label", F.log1p(LEAD_TIME)
    )

    min_days, max_days = train_df.agg(F.min(LEAD_TIME), F.max(LEAD_TIME)).first()
    if min_days == max_days:
        scored_df = orders
        predicted_days = F.lit(max_days)
    else:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
        scored_df = model.transform(assembled)
        predicted_days = F.least(
            F.greatest(F.expm1("prediction"), F.lit(min_days)), F.lit(max_days)
        )
    return scored_df.select(
        "SalesOrderID",
        "split",
        LEAD_TIME,
        predicted_days.cast("double").alias("predicted_days"),
    )


def predict_lead_time(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict each order's lead time in business days; orders on or after ``cutoff`` form the test set."""
    data = SalesData(spark, data_dir)
    return predict_lead_times(
        data.current_headers(), data.stored(LINES), data.stored(PRODUCTS), cutoff
    )


def _with_features(orders: DataFrame) -> DataFrame:
    """Add the ``features`` vector, filling nulls with 0."""
    is_dealer = F.col("is_dealer")
    month = F.month("OrderDate")
    base_features = [
        F.log1p("lines"),
        F.log1p("units"),
        F.col("has_bike"),
        F.col("has_made"),
    ]
    base_features += [month == month_number for month_number in range(1, 13)]
    # Each feature affects dealer orders differently, so add a dealer interaction term for each.
    features = [
        is_dealer,
        *base_features,
        *(F.when(is_dealer, feature) for feature in base_features),
    ]
    numeric_features = [
        F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features
    ]
    return orders.withColumn("features", array_to_vector(F.array(*numeric_features)))
