"""Repeat purchase prediction.

A logistic regression is trained on features as of one prediction horizon before the cutoff, labelled by
whether the customer ordered between then and the cutoff. It then scores features as of the cutoff.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.model.layouts import HEADERS, LINES
from ordermill.model.sales import SalesData
from ordermill.sources.scratch import materialize

# Half-lives, in days, for the exponentially decayed order count features.
_HALF_LIVES = (60, 180, 540)


def predict_repeat_probability(
    orders: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Predict the probability of a repeat order within ``months`` for customers who ordered before ``cutoff``."""
    orders = materialize(
        orders.select(
            "CustomerID", F.to_date("OrderDate").alias("day"), "OnlineOrderFlag"
        )
    )
    train_df = materialize(
        _build_customer_features(
            orders, F.add_months(F.lit(cutoff), -months), F.lit(cutoff)
        )
    )
    scoring_df = _build_customer_features(
        orders, F.lit(cutoff), F.add_months(F.lit(cutoff), months)
    )
    sample_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < positive_count < sample_count:
        model = LogisticRegression(regParam=1e-4, maxIter=40).fit(
            train_df.withColumn("label", F.expr("int(bought_again)"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((positive_count + 1) / (sample_count + 2))
    return scoring_df.select(
        "CustomerID",
        "order_count",
        "bought_again",
        probability.alias("repeat_probability"),
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1), months: int = 6
) -> DataFrame:
    """Predict from the orders before ``cutoff`` how likely each customer is to buy again within ``months``."""
    data = SalesData(spark, data_dir)
    purchase_ids = (
        data.current(LINES).where("OrderQty > 0").select(HEADERS.key).distinct()
    )
    return predict_repeat_probability(
        data.current(HEADERS).join(purchase_ids, HEADERS.key), cutoff, months
    )


def _build_customer_features(
    orders: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Build customer ``features`` from orders before ``start`` and flag who ordered again in ``[start, end)``."""
    order_date = F.col("day")
    age_days = F.when(order_date < start, F.datediff(start, order_date))
    customers = orders.groupBy("CustomerID").agg(
        *alias_columns(
            order_count=F.count(age_days),
            bought_again=F.count_if((order_date >= start) & (order_date < end)) > 0,
            silent_days=F.min(age_days),
            known_days=F.max(age_days),
            online_share=F.avg(
                F.when(order_date < start, F.col("OnlineOrderFlag").cast("int"))
            ),
            recent_orders=F.array(
                *(
                    F.log1p(F.sum(F.pow(F.lit(0.5), age_days / half_life)))
                    for half_life in _HALF_LIVES
                )
            ),
        )
    )
    count = F.col("order_count")
    recency = F.col("silent_days")
    tenure = F.col("known_days")
    missed_orders = recency * (count - 1) / (tenure - recency + _HALF_LIVES[0])
    base_features = F.array(
        *map(F.log1p, (count, recency, tenure, missed_orders)),
        recency / 365,
        1 / count,
        "online_share"
    )
    return customers.where(count > 0).withColumn(
        "features", array_to_vector(F.concat(base_features, "recent_orders"))
    )
