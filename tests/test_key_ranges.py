"""Tests for joins aligned with a table's range partitioning."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.model.publish import ORDER_TABLE
from ordermill.operators.key_ranges import build_range_partitioning, join_by_ranges
from ordermill.plans.refresh.tables import publish_orders
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples


def test_publish_orders_shuffles_each_side_once_and_writes_zstd(
    spark, like_a_cluster, awkward_dir, tmp_path, written_plans
):
    assert_matches_sql(
        publish_orders(spark, awkward_dir, tmp_path), awkward_dir, ORDER_TABLE
    )
    (plan,) = written_plans
    assert plan.count("Exchange") == 2
    part_file = next(Path(tmp_path, ORDER_TABLE).glob("*/*.parquet"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("hot_side", [0, 1])
def test_join_by_ranges_rebalances_skewed_range_and_matches_left_join(
    spark, like_a_cluster, monkeypatch, hot_side
):
    monkeypatch.setattr("ordermill.operators.key_ranges.ROWS_PER_TASK", 1000)
    sides = [
        spark.range(-500, 3000).selectExpr("id AS key", "id AS a"),
        spark.range(0, 4000, 2).selectExpr("id", "id"),
    ]
    sides[hot_side] = sides[hot_side].union(spark.range(20_000).selectExpr("8L", "id"))
    left, right = sides[0], sides[1].toDF("key", "b")
    joined = join_by_ranges(
        left, right, "key", build_range_partitioning(left, "key", "key_range")
    )
    assert "REBALANCE" in joined._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(joined, collect_tuples(left.join(right, "key", "left")))
