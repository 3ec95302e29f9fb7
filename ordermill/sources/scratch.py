"""Scratch space in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import run_concurrently
from ordermill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 16 << 20
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    It must be configured except in local mode, which falls back to the system temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared folder, to be deleted when the application exits."""
    return files.TemporaryFolder(
        spark, get_shared_folder(spark), f"ordermill-{label}"
    ).path


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized within this context when it exits."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark), "ordermill-steps")
    token = _step_folder.set(folder.path)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage once and read them back, truncating their lineage.

    The copy survives executor loss. Parquet also gives downstream steps column pruning and
    accurate size statistics from which Spark can choose join strategies.
    """
    spark = rows.sparkSession
    path = f"{_step_folder.get() or create_scratch_folder(spark, 'step')}/{uuid4().hex}"
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate data."""
    outer_context = copy_context()
    with short_lived_steps(spark):
        return outer_context.run(materialize, compute())


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )
