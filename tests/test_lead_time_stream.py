"""Tests for the lead-time stream's initial load when orders exceed the per-task row limit."""

import re

from ordermill.streaming.reports import stream_lead_time_by_category
from tests.support import assert_same_rows, settings


def test_initial_load_scales_partitions_and_avoids_sort_merge_join(
    spark, busy_dir, written_plans
):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert_same_rows(
            stream_lead_time_by_category(spark, busy_dir), [("Bikes", 0, None)]
        )
    (plan,) = (plan for plan in written_plans if "ProductID" in plan)
    assert re.search(
        r"hashpartitioning\(SalesOrderID#\d+L, ProductCategoryName#\d+, 2\)", plan
    )
    assert "SortMergeJoin" not in plan
