"""Tests that task count scales with data volume while task size stays bounded."""

import pytest

from ordermill.task_sizes import ROWS_PER_TASK, small_tasks
from tests.support import settings


def test_partition_count_scales_with_row_count(spark, like_a_cluster):
    with small_tasks(spark, 20 * ROWS_PER_TASK):
        assert (
            spark.range(100).selectExpr("id % 7").distinct().rdd.getNumPartitions()
            == 20
        )


def test_small_tasks_keeps_lower_size_limits_and_restores_conf_on_failure(spark):
    split_key = "spark.sql.files.maxPartitionBytes"
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(spark, {split_key: "1GB", advisory_key: "16k"}):
        original_conf = spark.conf.getAll
        with pytest.raises(RuntimeError), small_tasks(spark, 10**9):
            assert (spark.conf.get(split_key), spark.conf.get(advisory_key)) == (
                str(8 << 20),
                "16k",
            )
            raise RuntimeError("stopped for the test")
        assert spark.conf.getAll == original_conf
