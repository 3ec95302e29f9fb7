"""Incremental merges into a partitioned warehouse table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermill.functions.columns import column
from ordermill.operators.key_set import KeySet
from ordermill.operators.versions import apply_changes, get_latest_changes
from ordermill.sources import files
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import BY_BATCH, Warehouse, side_table_name


class ChangeLog:
    """A table's log of changes received from one feed, including deletes. It shares the table's lifecycle."""

    def __init__(self, warehouse: Warehouse, table: str, feed: str, key: str) -> None:
        self._warehouse = warehouse
        self._name = side_table_name(table, feed)
        self._key = key
        self._last_applied_file = f"{warehouse.path(self._name)}/_last_applied"

    def add(self, changes: DataFrame) -> DataFrame:
        """Append the latest change per key unless it is already logged, and return all pending changes.

        These include changes from an earlier run that stopped before ``mark_applied``.
        """
        new_changes = get_latest_changes(changes, self._key)
        if self._warehouse.exists(self._name):
            new_changes = new_changes.join(self.rows(), "ChangeID", "left_anti")
        self._warehouse.write_batch(self._name, new_changes)
        last_applied = int(
            files.read_text(self._warehouse.spark, self._last_applied_file) or -1
        )
        return self._warehouse.read(self._name, F.col(BY_BATCH.column) > last_applied)

    def rows(self) -> DataFrame:
        """Return all logged changes."""
        return self._warehouse.read(self._name)

    def apply_to(self, source: DataFrame, keys: KeySet | None = None) -> DataFrame:
        """Apply any logged changes to ``source``, filtering the result to ``keys`` if given."""
        filter_by_keys = keys.select if keys else lambda df: df
        if not self._warehouse.exists(self._name):
            return filter_by_keys(source)
        # A change can move a row into or out of the key set, so only pre-filter the log on the feed's own key.
        changes = (
            filter_by_keys(self.rows())
            if keys and keys.key == self._key
            else self.rows()
        )
        return filter_by_keys(apply_changes(filter_by_keys(source), changes, self._key))

    def mark_applied(self) -> None:
        """Record that all logged changes have been applied to the table."""
        last_batch = max(self._warehouse.partitions(self._name))
        files.write_text(
            self._warehouse.spark, self._last_applied_file, str(last_batch)
        )


def replace_keys(
    warehouse: Warehouse,
    table: str,
    keys: KeySet,
    new_rows: DataFrame,
    rebuild: Callable[[], DataFrame],
) -> None:
    """Replace all stored rows for ``keys`` with ``new_rows``, rewriting only the affected partitions.

    The table is partitioned by key range, and ranges containing none of the keys are pruned.
    The operation is idempotent. ``rebuild`` recomputes the whole table from its sources, and is
    only called to recover partitions whose overwrite was interrupted in an earlier run.
    """
    if interrupted := warehouse.interrupted_partitions(table):
        warehouse.replace_partitions(
            table, align_to_table_schema(warehouse, table, rebuild()), interrupted
        )

    new_rows = materialize(align_to_table_schema(warehouse, table, new_rows))
    warehouse.admit_columns(table, new_rows.schema)
    partitioning = warehouse.partitioning(table)
    partition_id = F.expr(partitioning.expression).alias("place")
    in_ranges = F.expr(
        f"{partitioning.column} div {partitioning.folders_per_range}"
    ).isin(keys.distinct_values(F.expr(partitioning.key_range)))
    old_partitions = keys.select(
        warehouse.read(table, in_ranges).select(keys.key, partition_id).distinct()
    ).select("place")
    if (
        partitions := old_partitions.union(new_rows.select(partition_id))
        .agg(F.collect_set("place"))
        .first()[0]
    ):
        unchanged_rows = keys.exclude(
            warehouse.read(table, F.col(partitioning.column).isin(partitions))
        )
        warehouse.replace_partitions(
            table,
            unchanged_rows.unionByName(new_rows, allowMissingColumns=True),
            partitions,
        )


def align_to_table_schema(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Cast columns to string where the table stores them as strings, such as extra columns from a CSV export."""
    string_columns = {
        field.name
        for field in warehouse.schema(table)
        if field.dataType == StringType()
    }
    return df.withColumns(
        {
            name: column(name).cast("string")
            for name in df.columns
            if name in string_columns
        }
    )
