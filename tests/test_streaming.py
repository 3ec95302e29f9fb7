"""Tests for streaming jobs across multiple micro-batches, failures between writes, and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.jobs import JOBS
from ordermill.streaming.job import TriggerConfig
from ordermill.streaming.orders import stream_publish_orders
from tests import awkward
from tests.support import (
    add_part_file,
    assert_matches_sql,
    collect_tuples,
    write_tables,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

STREAMED_TABLES = {
    "stream_publish_orders": ["sales_order_detail", "sales_order_header"],
    "stream_top_color_by_year": ["sales_order_detail"],
    "stream_lead_time_by_category": ["order_header_changes"],
    "stream_sliding_revenue": ["sales_order_detail"],
    "stream_order_status": ["order_header_changes"],
    "stream_late_changes": ["order_detail_changes"],
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batching_and_restarts_do_not_change_result(spark, tmp_path, stop_at, name):
    tables = awkward.generate_tables(seed=2)
    sources = STREAMED_TABLES[name]
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(
        tmp_path / "in", **tables | {table: tables[table][0::3] for table in sources}
    )

    def run_with_failures(*write_numbers):
        for write_number in write_numbers:
            stop_at(write_number)
            with pytest.raises(Exception, match="stopped"):
                JOBS[name](spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
        assert_matches_sql(
            JOBS[name](spark, data_dir, output_dir, ONE_FILE_PER_BATCH), data_dir, name
        )

    run_with_failures(2)
    for table in sources:
        add_part_file(data_dir, table, tables[table][1::3])
        add_part_file(data_dir, table, tables[table][2::3])
    run_with_failures(1, 2, 3)
    run_with_failures()


def test_late_arriving_header_backfills_unmatched_lines(spark, tmp_path):
    line = {"SalesOrderDetailID": 1, "SalesOrderID": 7, "OrderQty": 1, "ProductID": 1}
    data_dir = write_tables(tmp_path / "in", sales_order_detail=[line])

    def publish_and_collect_customer_ids():
        return sorted(
            collect_tuples(
                stream_publish_orders(spark, data_dir, str(tmp_path / "out")).select(
                    "CustomerID"
                )
            )
        )

    assert publish_and_collect_customer_ids() == [(None,)]
    add_part_file(
        data_dir, "sales_order_header", [{"SalesOrderID": 7, "CustomerID": 1}]
    )
    assert publish_and_collect_customer_ids() == [(1,)]
    add_part_file(
        data_dir, "sales_order_header", [{"SalesOrderID": 7, "CustomerID": 2}]
    )
    add_part_file(data_dir, "sales_order_detail", [line])
    assert publish_and_collect_customer_ids() == [(1,), (1,), (2,), (2,)]


def test_interval_trigger_keeps_processing_new_files(spark, tmp_path):
    name = "stream_late_changes"
    changes = awkward.generate_tables()["order_detail_changes"]
    data_dir = write_tables(tmp_path / "in", order_detail_changes=changes[:100])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS[name],
            spark,
            data_dir,
            str(tmp_path / "out"),
            TriggerConfig(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_part_file(data_dir, "order_detail_changes", changes[100:])
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), data_dir, name)


def test_stream_restores_conf_and_cleans_up_scratch_data(spark, awkward_dir, tmp_path):
    def snapshot_session_state():
        return spark.conf.getAll, sorted(
            os.listdir(spark.conf.get("spark.checkpoint.dir"))
        )

    before = snapshot_session_state()
    JOBS["stream_top_color_by_year"](spark, awkward_dir, str(tmp_path))
    assert snapshot_session_state() == before
    assert spark.streams.active == []
