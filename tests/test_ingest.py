"""Test raw ingestion and profiling of inputs too large for a single task."""

import re

from ordermill.plans.refresh.ingest import raw_ingest
from tests.support import assert_same_rows, settings


def test_distinct_count_partitions_scale_with_row_count(spark, tmp_path, written_plans):
    row_counts = {"products": 1, "sales_order_header": 2, "sales_order_detail": 300_000}
    for table, count in row_counts.items():
        (tmp_path / f"{table}.csv").write_text(
            "ID\n" + "".join(f"{row_id:06}\n" for row_id in range(count))
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        profile = raw_ingest(spark, str(tmp_path))
        assert_same_rows(
            profile,
            [
                (f"raw_{table}", "ID", count, 0, count, 6 * count)
                for table, count in row_counts.items()
            ],
        )
    assert re.search(r"hashpartitioning\(.*value#\d+, 2\)", written_plans[-1])
