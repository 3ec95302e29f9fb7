"""Source, trigger and checkpoint handling shared by all streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.model.sales import SalesData
from ordermill.sources.scratch import short_lived_steps
from ordermill.sources.warehouse import Warehouse

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a stream.

    Each micro-batch reads up to ``files_per_batch`` files per source if set, and otherwise up to
    ``bytes_per_batch``. Without an ``interval``, the job processes the available files and returns.
    With one, such as ``"5 minutes"``, it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    bytes_per_batch: int = 256 << 30
    interval: str | None = None


class StreamJob:
    """A named stream over the tables in ``data_dir``. Reuse ``output_dir`` to resume from its checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        trigger_config: TriggerConfig,
    ) -> None:
        self.spark = spark
        self.name = name
        self.data = SalesData(spark, data_dir)
        self.warehouse = Warehouse(spark, output_dir)
        self.pace = trigger_config

    def source(self, table: str) -> DataFrame:
        """Read a table's existing and newly arriving Parquet files as a stream."""
        if self.pace.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.pace.files_per_batch}
        else:
            rate_limit = {"maxBytesPerTrigger": self.pace.bytes_per_batch}
        reader = self.spark.readStream.schema(self.data.table(table).schema).options(
            **rate_limit
        )
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.data.data_dir}/{{{table}.parquet}}")

    def state_table(self, name: str) -> str:
        """Return the name of a state table private to this stream, stored next to its checkpoint."""
        return f"_streams/{self.name}/{name}"

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its number, blocking until the query terminates."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
            with short_lived_steps(self.spark):
                process_batch(batch_df, batch_no)

        interval = self.pace.interval
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch_with_cleanup)
            .option(
                "checkpointLocation",
                self.warehouse.path(self.state_table("checkpoint")),
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _temporary_defaults(self.spark, _STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
