from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ordermill.sources.scratch import materialize, get_shared_folder
from ordermill.sources.warehouse import (
    BY_BATCH,
    Partitioning,
    TableExistsError,
    TableNotFoundError,
    Warehouse,
    side_table_name,
)
from tests.support import assert_same_rows, list_data_files, make_df

BY_TENS = Partitioning("tens", "id div 10")
parametrize_partitioning = pytest.mark.parametrize(
    "partitioning", [None, BY_BATCH, BY_TENS], ids=["plain", "batches", "tens"]
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def ids(spark):
    return lambda *values: make_df(spark, "id long", [(value,) for value in values])


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@parametrize_partitioning
def test_write_modes(warehouse, ids, partitioning):
    assert collect_sorted_ids(
        warehouse.write("t", ids(1, 11), "fail", partitioning)
    ) == [1, 11]
    assert collect_sorted_ids(warehouse.write("t", ids(1, 21), "append")) == [
        1,
        1,
        11,
        21,
    ]
    with pytest.raises(TableExistsError):
        warehouse.write("t", ids(5), "fail")
    assert collect_sorted_ids(warehouse.read("t")) == [1, 1, 11, 21]
    assert collect_sorted_ids(
        warehouse.write("t", ids(7), partitioning=partitioning)
    ) == [7]


@parametrize_partitioning
def test_overwrite_can_read_from_target_table(spark, tmp_path, ids, partitioning):
    warehouse = Warehouse(spark, str(tmp_path / "with space"))
    table = warehouse.write("t", ids(1, 11), partitioning=partitioning)
    assert collect_sorted_ids(
        warehouse.write("t", table.where("id > 1"), partitioning=partitioning)
    ) == [11]


@parametrize_partitioning
def test_partial_write_failure_preserves_existing_table(
    spark, warehouse, ids, partitioning
):
    warehouse.write("t", ids(1, 11), partitioning=partitioning)
    failing_df = spark.range(0, 40, 1, 4).where(
        F.assert_true(F.col("id") < 35, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.write("t", failing_df, partitioning=partitioning)
    assert collect_sorted_ids(warehouse.read("t")) == [1, 11]
    assert collect_sorted_ids(
        warehouse.write("t", ids(2), partitioning=partitioning)
    ) == [2]
    assert collect_sorted_ids(spark.read.parquet(warehouse.path("t"))) == [2]


@parametrize_partitioning
def test_empty_table_preserves_schema(warehouse, ids, partitioning):
    table = warehouse.write("t", ids(), partitioning=partitioning)
    assert (table.dtypes, table.collect()) == ([("id", "bigint")], [])


def test_appends_match_columns_by_name(spark, warehouse):
    warehouse.write("t", make_df(spark, "a long, b string", [(1, "x")]))
    table = warehouse.write(
        "t", make_df(spark, "c boolean, a long", [(True, 2)]), "append"
    )
    assert_same_rows(table, [(1, "x", None), (2, None, True)])
    with pytest.raises(TypeError, match="bigint, not string"):
        warehouse.write("t", make_df(spark, "a string", [("3",)]), "append")


def test_invalid_arguments_are_rejected(warehouse, ids):
    with pytest.raises(TableNotFoundError):
        warehouse.read("absent")
    with pytest.raises(ValueError, match="write mode"):
        warehouse.write("t", ids(1), "upsert")
    with pytest.raises(ValueError, match="names its folders"):
        warehouse.write("t", ids(1).withColumn("Tens", F.lit(5)), partitioning=BY_TENS)
    for name in ("", "..", "a/../..", "/a"):
        with pytest.raises(ValueError, match="table name"):
            warehouse.write(name, ids(1))


def test_fail_and_append_modes_do_not_overwrite_unmanaged_files(spark, warehouse, ids):
    ids(1).write.parquet(warehouse.path("t"))
    with pytest.raises(TableExistsError):
        warehouse.write("t", ids(2), "fail")
    with pytest.raises(TableNotFoundError):
        warehouse.write("t", ids(2), "append")
    assert collect_sorted_ids(spark.read.parquet(warehouse.path("t"))) == [1]


def test_write_batch_is_idempotent_per_batch_id(warehouse, ids):
    for batch_id, batch_df in [
        (0, ids(1)),
        (1, ids(2, 3)),
        (1, ids(2, 3)),
        (None, ids(4)),
    ]:
        warehouse.write_batch("t", batch_df, batch_id)
    assert collect_sorted_ids(warehouse.read("t")) == [1, 2, 3, 4]
    assert collect_sorted_ids(warehouse.read("t", F.col(BY_BATCH.column) == 2)) == [4]


def test_replace_partitions_overwrites_only_listed_partitions(warehouse, ids):
    table = warehouse.write("t", ids(1, 11, 21), partitioning=BY_TENS)
    files_before = list_data_files(warehouse.path("t"))
    warehouse.replace_partitions(
        "t", table.where("id = 1").union(ids(2, 22, 31)), [0, 1, 3]
    )
    assert collect_sorted_ids(warehouse.read("t")) == [1, 2, 21, 31]
    assert list_data_files(warehouse.path("t"))["tens=2"] == files_before["tens=2"]
    assert warehouse.interrupted_partitions("t") == []


def test_interrupted_partitions_are_tracked_until_rewritten(warehouse, ids):
    table = warehouse.write("t", ids(1, 11), partitioning=BY_TENS)
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_partitions(
            "t", table.where(F.raise_error("stopped").isNull()), [0, 1]
        )
    assert collect_sorted_ids(warehouse.read("t")) == [1, 11]
    warehouse.replace_partitions("t", ids(2), [0])
    assert warehouse.interrupted_partitions("t") == [1]


def test_side_table_is_hidden_and_dropped_on_parent_overwrite(spark, warehouse, ids):
    warehouse.write("t", ids(1), partitioning=BY_TENS)
    warehouse.write_batch(side_table_name("t", "log"), ids(9))
    assert collect_sorted_ids(spark.read.parquet(warehouse.path("t"))) == [1]
    warehouse.write("t", ids(2), partitioning=BY_TENS)
    assert not warehouse.exists(side_table_name("t", "log"))


def test_tables_can_be_queried_by_name(spark, warehouse, ids):
    warehouse.write("numbers", ids(1, 2))
    assert Warehouse(spark, warehouse.root).register_views() == ["numbers"]
    assert spark.sql("SELECT sum(id) FROM numbers").first()[0] == 3


def test_scratch_data_is_written_to_checkpoint_dir(spark, ids):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in materialize(ids(1)).inputFiles())
    assert Warehouse(spark).root.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
