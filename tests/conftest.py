import itertools
import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ordermill.session import build_session
from ordermill.sources.warehouse import Warehouse
from tests import awkward
from tests.support import CLUSTER_LIKE_SETTINGS, settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # With thousands of tiny jobs, JIT compilation, plan rendering and checksum files would dominate runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "3000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def busy_dir(spark, tmp_path_factory):
    """Write a skewed synthetic dataset of 300,000 single-line orders, all for the same product."""
    data_dir = tmp_path_factory.mktemp("busy")
    product = {
        "ProductID": 1,
        "SafetyStockLevel": 1,
        "ReorderPoint": 1,
        "ProductCategoryName": "Bikes",
    }
    write_tables(data_dir, products=[product])
    order_lines_df = spark.range(0, 300_000, 1, 2).selectExpr(
        *(
            "id AS SalesOrderDetailID",
            "id AS SalesOrderID",
            "1L AS OrderQty",
            "1L AS ProductID",
        ),
        *(
            "'2' AS UnitPrice",
            "'0' AS UnitPriceDiscount",
            "TIMESTAMP_NTZ '2024-01-01' AS ModifiedDate",
        ),
    )
    order_lines_df.write.parquet(
        str(data_dir / "sales_order_detail.parquet"), mode="append"
    )
    return str(data_dir)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that makes a job fail once, right after its n-th table write."""

    def inject_failure(fail_after_writes):
        write_counter = itertools.count(1)

        def wrap_write(method):
            def write_then_fail(*args, **kwargs):
                result = method(*args, **kwargs)
                if next(write_counter) == fail_after_writes:
                    raise RuntimeError("stopped for the test")
                return result

            return write_then_fail

        monkeypatch.undo()
        for name in ("write", "write_batch", "replace_partitions"):
            monkeypatch.setattr(Warehouse, name, wrap_write(getattr(Warehouse, name)))

    return inject_failure
