"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.jobs import JOBS
from ordermill.model.layouts import LINES
from ordermill.model.publish import join_orders_weighted
from ordermill.model.sales import SalesData
from ordermill.operators.joins import fan_out_join, lookup_join
from ordermill.operators.key_set import KeySet
from ordermill.plans.pricing.prices import estimate_price_elasticities
from ordermill.plans.quality.lines import find_line_problems
from ordermill.plans.revenue.colors import compute_color_totals
from tests.support import assert_same_rows, settings, collect_tuples

ROWS = 300_000


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def skewed(spark, like_a_cluster):
    """Yield a DataFrame with key 0 in a third of its rows, scaling the AQE size thresholds down to match."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings(spark, skew_conf):
        yield spark.range(0, ROWS, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
        )


def test_lookup_join_splits_hot_key_when_joining_to_own_aggregate(skewed):
    max_by_key = skewed.groupBy("key").agg(F.max("value").alias("top"))
    assert (
        max_partition_rows(skewed.join(max_by_key, "key", "left").where("value <= top"))
        > ROWS / 3
    )
    assert (
        max_partition_rows(lookup_join(skewed, max_by_key, "key").where("value <= top"))
        < ROWS / 10
    )


def test_fan_out_join_splits_hot_key_on_right_side(spark, skewed):
    keys = spark.range(ROWS).toDF("key")
    assert (
        max_partition_rows(fan_out_join(keys, skewed, "key").where("NOT value <=> key"))
        < ROWS / 10
    )


def test_lookup_join_splits_hot_key_after_large_key_set_filter(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr("ordermill.operators.key_set.MAX_BROADCAST_KEYS", 0)
    keys = spark.range(ROWS).selectExpr("id AS key", "id AS other")
    joined = lookup_join(KeySet(keys, "key").select(skewed), keys, "key")
    assert max_partition_rows(joined.where("NOT value <=> other")) < ROWS / 10


def test_reports_avoid_join_explosion_on_duplicate_keys(spark):
    base_df = spark.range(ROWS)
    lines = base_df.selectExpr(
        "1L AS SalesOrderID",
        "1L AS ProductID",
        "1L AS OrderQty",
        "2BD AS UnitPrice",
        "0BD AS UnitPriceDiscount",
    )
    headers = base_df.selectExpr(
        "1L AS SalesOrderID", "DATE '2024-01-01' AS OrderDate", "OrderDate AS ShipDate"
    )
    products = base_df.selectExpr("1L AS ProductID", "'Red' AS Color")
    totals = compute_color_totals(
        join_orders_weighted(lines, headers, "OrderDate"), products
    )
    assert collect_tuples(totals) == [(2024, "Red", 2 * ROWS**3, ROWS**3, 0)]


def test_lines_are_not_joined_to_every_product_price(spark):
    lines = np.arange(100_000)
    versions = np.arange(1, 10_001)
    net_prices = lines % 12_000 + 1
    quantities = 1 + 24_000 // (lines % 12_000 + 1000)
    orders = spark.range(len(lines)).selectExpr(
        *(
            "id AS SalesOrderDetailID",
            "1L AS ProductID",
            "1 + 24000 div (id % 12000 + 1000) AS OrderQty",
        ),
        *(
            "decimal(id % 12000 + 2) AS UnitPrice",
            "1BD AS UnitPriceDiscount",
            "1BD AS TotalLineExtendedPrice",
        ),
        *(
            "DATE '2024-01-01' AS OrderDate",
            "DATE '2024-01-02' AS ShipDate",
            "true AS OnlineOrderFlag",
        ),
    )
    products = spark.range(1, len(versions) + 1).selectExpr(
        "1L AS ProductID",
        "'Bikes' AS ProductCategoryName",
        "decimal(id) AS StandardCost",
        "decimal(id) AS ListPrice",
    )
    below_cost = [
        (line, int(n)) for line, n in enumerate(len(versions) - net_prices) if n > 0
    ]
    assert_same_rows(
        find_line_problems(orders, products),
        [(line, "below_cost", n, n) for line, n in below_cost],
    )

    x = np.log(net_prices)
    y = np.log(quantities)
    log_list_prices = np.log(versions)
    covariance = np.cov(x, y, bias=True)[0, 1]
    slope = covariance / (x.var() + log_list_prices.var())
    expected_fit = (
        slope,
        y.mean() - slope * (x.mean() - log_list_prices.mean()),
        slope * covariance / y.var(),
    )
    assert_same_rows(
        estimate_price_elasticities(orders, products),
        [("Bikes", True, 10**9, *expected_fit)],
    )


def test_versions_are_partially_deduplicated_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(SalesData(spark, awkward_dir).current(LINES))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_key_set_pushes_down_filter_and_avoids_shuffle(
    spark, like_a_cluster, awkward_dir
):
    keys = KeySet(spark.range(5, 9).toDF("SalesOrderID"), "SalesOrderID")
    plan = get_executed_plan(keys.select(SalesData(spark, awkward_dir).stored(LINES)))
    assert "hashpartitioning" not in plan
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(SalesOrderID,5\)", plan)


def test_report_prunes_unused_columns(spark, awkward_dir):
    plan = get_executed_plan(JOBS["revenue_by_year_color"](spark, awkward_dir))
    scans = {
        tuple(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)", plan)
    }
    assert scans == {
        ("SalesOrderID", "OrderQty", "ProductID", "UnitPrice", "UnitPriceDiscount"),
        ("SalesOrderID", "OrderDate"),
        ("ProductID", "Color"),
    }
