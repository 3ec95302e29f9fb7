"""State that streaming jobs persist across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import column
from ordermill.operators.key_set import KeySet
from ordermill.sources.warehouse import BY_BATCH
from ordermill.streaming.job import StreamJob


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    batch_time = F.col("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*map(column, stream.columns))
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


class BatchLog:
    """A log table with one partition per micro-batch that supports lookups by key."""

    def __init__(self, job: StreamJob, name: str) -> None:
        self._warehouse = job.warehouse
        self._table = job.state_table(name)

    def add(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch to the log and return its rows, read back from storage."""
        return self._warehouse.write_batch(self._table, df, batch_no)

    def add_unseen(self, batch_no: int, df: DataFrame, key: str) -> DataFrame:
        """Like ``add``, but first deduplicate rows within the batch and against earlier batches."""
        new_df = df.distinct()
        if batch_no:
            existing_df = self.before(batch_no, KeySet(df, key))
            join_conditions = [
                df[name].eqNullSafe(existing_df[name]) for name in df.columns
            ]
            new_df = new_df.join(existing_df, join_conditions, "left_anti")
        return self.add(batch_no, new_df.sortWithinPartitions(key))

    def rows(self) -> DataFrame:
        """Return all rows in the log."""
        return self._warehouse.read(self._table)

    def before(self, batch_no: int, keys: KeySet) -> DataFrame:
        """Return the rows matching ``keys`` from batches before ``batch_no``."""
        return keys.select(
            self._warehouse.read(self._table, F.col(BY_BATCH.column) < batch_no)
        )


class Snapshot:
    """A state table that each micro-batch recomputes from the previous snapshot.

    Batches alternate between two copies, so a replayed batch can still read its input state.
    """

    def __init__(
        self, job: StreamJob, name: str, start: DataFrame | None = None
    ) -> None:
        self._warehouse = job.warehouse
        self._copies = job.state_table(f"{name}_even"), job.state_table(f"{name}_odd")
        self._start = start

    def extended(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Return the union of ``df`` and the snapshot preceding this batch, if any."""
        previous_df = (
            self._warehouse.read(self._copies[(batch_no - 1) % 2])
            if batch_no
            else self._start
        )
        return df if previous_df is None else previous_df.unionByName(df)

    def save(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write the snapshot for this batch and return it, read back from storage."""
        return self._warehouse.write(self._copies[batch_no % 2], df)

    def add_up(
        self, batch_no: int, increments: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add a batch's increments to the running totals per ``keys``, then save and return them."""
        sum_exprs = [
            F.sum(name).alias(name) for name in increments.columns if name not in keys
        ]
        return self.save(
            batch_no, self.extended(batch_no, increments).groupBy(*keys).agg(*sum_exprs)
        )
