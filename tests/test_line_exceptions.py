"""Tests for detecting invalid order lines without joining every line to its header."""

from ordermill.plans.quality.lines import order_line_exceptions
from tests.support import assert_matches_sql, settings


def test_only_candidate_lines_are_joined_to_headers(
    spark, like_a_cluster, awkward_dir, written_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert_matches_sql(
            order_line_exceptions(spark, awkward_dir),
            awkward_dir,
            "order_line_exceptions",
        )
    (line_scan_plan,) = (
        plan for plan in written_plans if "sales_order_detail.parquet" in plan
    )
    assert "sales_order_header.parquet" not in line_scan_plan
    assert "SortMergeJoin" not in line_scan_plan
