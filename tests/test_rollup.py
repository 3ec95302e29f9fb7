"""Tests for the revenue rollup when orders exceed the per-task row limit."""

import re

from ordermill.plans.revenue.categories import revenue_rollup
from tests.support import assert_matches_sql, settings


def test_orders_are_hash_partitioned_across_tasks(spark, busy_dir, written_plans):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_matches_sql(revenue_rollup(spark, busy_dir), busy_dir, "revenue_rollup")
    plan = "\n".join(written_plans)
    assert re.search(r"hashpartitioning\(SalesOrderID#\d+L, 2\)", plan)
    assert re.search(r"ShuffledHashJoin \[greatest\(ProductID", plan)
