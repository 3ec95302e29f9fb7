"""Impute missing product categories with user-defined rules or a classifier."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.model.layouts import PRODUCTS
from ordermill.model.publish import (
    CATEGORY,
    SUBCATEGORY,
    fill_missing_product_attributes,
)
from ordermill.model.sales import SalesData
from ordermill.operators.joins import lookup_join, skew_join
from ordermill.operators.text_rules import find_best_matching_rules
from ordermill.sources.scratch import materialize

RULE_TABLE = "category_rules"

# Every product has this feature, so it predicts the most frequent label.
_DEFAULT_FEATURE = ""
# Pseudo-count added to each feature, distributed according to the label priors.
_SMOOTHING = 2
_HOLDOUT_MODULUS = 5
_NUMERIC_FEATURE_COLUMNS = ("ListPrice", "Weight", "SafetyStockLevel")


def fill_from_rules(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Fill each missing category from the subcategory's best matching rule, recorded in ``RuleID``.

    Rules are matched once per distinct subcategory, not once per product.
    """
    is_missing = F.isnull(CATEGORY)
    best_rules = find_best_matching_rules(
        products.where(is_missing), SUBCATEGORY, rules
    )
    lookup = materialize(
        best_rules.select(SUBCATEGORY, "RuleID", F.col("Category").alias("_by_rule"))
    )
    fill_exprs = {
        CATEGORY: F.coalesce(CATEGORY, "_by_rule"),
        "RuleID": F.when(is_missing, F.col("RuleID")),
    }
    return (
        lookup_join(products, lookup, SUBCATEGORY)
        .withColumns(fill_exprs)
        .drop("_by_rule")
    )


def suggest_categories(products: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` and its ``confidence`` for each product, using a decision list.

    Each feature predicts its most likely label, and a product takes the prediction with the highest
    confidence (Yarowsky, ACL 1994). The model is a table with one row per feature, so it supports any number
    of labels and features. Categorised products whose ID is a multiple of five form the ``test`` split;
    the other categorised ones form the ``train`` split. Neither the subcategory nor the ID is a feature.
    """
    split = (
        F.when(F.isnull(CATEGORY), "unlabeled")
        .when(F.col("ProductID") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    product_columns = ["ProductID", "split", CATEGORY]
    features = materialize(
        products.withColumn("split", split).select(
            *product_columns, F.explode(_extract_features()).alias("trait")
        )
    )
    model = materialize(_fit_decision_list(features.where("split = 'train'")))
    predictions = (
        lookup_join(features, model, "trait")
        .groupBy(*product_columns)
        .agg(F.max("best").alias("best"))
    )
    return predictions.select(
        *product_columns, "best.predicted_category", "best.confidence"
    )


def fill_category_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories from a user-defined table of ordered rules instead of the built-in ones."""
    data = SalesData(spark, data_dir)
    filled_products = fill_from_rules(data.stored(PRODUCTS), data.table(RULE_TABLE))
    return filled_products.select("ProductID", SUBCATEGORY, CATEGORY, "RuleID")


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for products that the subcategory rules leave uncategorised."""
    return suggest_categories(
        fill_missing_product_attributes(SalesData(spark, data_dir).current(PRODUCTS))
    )


def _fit_decision_list(train: DataFrame) -> DataFrame:
    """Return each feature's most likely label and its smoothed probability in the ``best`` struct."""
    joint_counts = materialize(
        train.groupBy("trait", CATEGORY).agg(F.count("*").alias("both"))
    )
    label_counts = joint_counts.where(F.col("trait") == _DEFAULT_FEATURE).select(
        CATEGORY, F.col("both").alias("with_label")
    )
    prior = F.col("with_label") / label_counts.agg(F.sum("with_label")).scalar()
    support = F.col("both") + _SMOOTHING * prior
    feature_stats = (
        skew_join(joint_counts, label_counts, CATEGORY)
        .groupBy("trait")
        .agg(
            *alias_columns(
                with_trait=F.sum("both"),
                top=F.max(F.struct(support.alias("support"), CATEGORY)),
            )
        )
    )
    confidence = F.col("top.support") / (F.col("with_trait") + _SMOOTHING)
    prediction = F.struct(
        *alias_columns(confidence=confidence, predicted_category=F.col("top")[CATEGORY])
    )
    return feature_stats.select("trait", prediction.alias("best"))


def _extract_features() -> Column:
    """Build an array of name tokens, the default feature, ``MakeFlag`` and log-scale numeric buckets."""
    name = F.lower(F.coalesce("ProductName", F.lit("")))
    buckets = [
        F.concat_ws(
            "=", F.lit(column_name), F.floor(F.log2(column_name) * 2).cast("string")
        )
        for column_name in _NUMERIC_FEATURE_COLUMNS
    ]
    make_flag = F.concat_ws("=", F.lit("MakeFlag"), F.col("MakeFlag").cast("string"))
    tokens = F.regexp_extract_all(name, F.lit(r"[\p{L}\p{N}]++"), 0)
    return F.array_union(tokens, F.array(F.lit(_DEFAULT_FEATURE), make_flag, *buckets))
