"""Named tables stored as plain Parquet directories under a common root."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.sources import files
from ordermill.sources.scratch import create_scratch_folder

WriteMode = Literal["replace", "append", "fail"]

_DEFINITION_FILE = "_table.json"
_REPLACING_FILE = "_replacing.json"
_SUPERSEDED_FILE = "_superseded"
# Keep row groups small, since a row group is the smallest unit a task can read.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 8 << 20}


class TableExistsError(RuntimeError):
    """Raised when a write in ``fail`` mode targets an existing table."""


class TableNotFoundError(LookupError):
    """Raised when a table was never written or its initial write did not complete."""


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec. ``expression`` is SQL that evaluates to a non-null integer.

    ``column`` is the partition column and is not part of the table schema. For range partitioning,
    ``key_range`` is a SQL expression over the key alone that equals ``expression div folders_per_range``.
    """

    column: str
    expression: str
    key_range: str | None = None
    folders_per_range: int = 1


# For tables appended to in whole batches. The initial load is batch 0; write_batch adds the rest.
BY_BATCH = Partitioning("ordermill_batch", "0")


class Warehouse:
    """Reads and writes tables under a root directory, which defaults to a new scratch directory.

    Tables can be opened by any Parquet reader. A metadata file with the schema and partitioning is
    written last, next to the data files. It distinguishes complete tables from partial writes and
    preserves the schema of empty tables without a metastore.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else create_scratch_folder(spark, "warehouse")
        )

    def path(self, name: str) -> str:
        """Return the directory path of a table or report."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"Not a table name: {name!r}")
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists and was written completely."""
        return bool(self._read_note(name, _DEFINITION_FILE))

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name and return the names."""
        names = sorted(filter(self.exists, files.list_sizes(self.spark, self.root)))
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def read(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Read a table. ``predicate`` may reference the partition column to prune partitions."""
        schema, partitioning = self._definition(name)
        partition_columns = [partitioning.column] if partitioning else []
        read_schema = StructType(
            [*schema, *(StructField(field, LongType()) for field in partition_columns)]
        )
        df = self.spark.read.schema(read_schema).parquet(self.path(name))
        return (df if predicate is None else df.where(predicate)).drop(
            *partition_columns
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        mode: WriteMode = "replace",
        partitioning: Partitioning | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Write ``df`` to a table and return the full table, read back from storage.

        If the table exists, ``replace`` drops the old rows only after all new rows are written,
        ``append`` matches columns by name and keeps the existing partitioning, and ``fail`` raises
        ``TableExistsError``. Set ``arranged`` if each task already holds rows for only a few table
        partitions, so that a new or replaced table can be written without a shuffle.
        """
        if mode not in get_args(WriteMode):
            raise ValueError(
                f"Unknown write mode {mode!r}; use one of {get_args(WriteMode)}."
            )
        if mode == "replace" or self._is_vacant(name):
            self._replace(name, df, partitioning, arranged)
        elif mode == "append":
            self._append(name, df)
        else:
            raise TableExistsError(f"Table {name} already exists in {self.root}.")
        return self.read(name)

    def write_batch(
        self, name: str, df: DataFrame, batch_no: int | None = None
    ) -> DataFrame:
        """Write one batch of a ``BY_BATCH`` table, by default the next one, and read it back.

        Reusing a batch number overwrites that batch, which makes micro-batch replays idempotent.
        Each task writes a single file, whose rows become visible atomically.
        """
        if self._is_vacant(name):
            self._define(name, df.schema, BY_BATCH)
        if self.partitioning(name) != BY_BATCH:
            raise ValueError(f"Table {name} is not stored in batches.")
        self.admit_columns(name, df.schema)
        if batch_no is None:
            batch_no = max(self.partitions(name), default=-1) + 1
        path = self._partition_path(name, BY_BATCH, batch_no)
        df.write.options(**_PARQUET_OPTIONS).mode("overwrite").option(
            "maxRecordsPerFile", 0
        ).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def schema(self, name: str) -> StructType:
        """Return the table schema."""
        return self._definition(name)[0]

    def partitions(self, name: str) -> list[int]:
        """List the partition values or batch numbers of a partitioned table."""
        return [
            int(dir_name.partition("=")[2])
            for dir_name in files.list_sizes(self.spark, self.path(name))
        ]

    def partitioning(self, name: str) -> Partitioning | None:
        """Return the table's partition spec, or ``None`` if it is unpartitioned."""
        return self._definition(name)[1]

    def replace_partitions(
        self, name: str, df: DataFrame, partitions: Sequence[int]
    ) -> None:
        """Overwrite only the given partitions with the matching rows of ``df``.

        ``df`` may be derived from the table itself. Spark commits the partitions one at a time, so
        ``interrupted_partitions`` lists them until the whole overwrite completes.
        """
        partitioning = self.partitioning(name)
        if partitioning in (None, BY_BATCH):
            raise ValueError(f"Table {name} is not partitioned by its content.")
        self.admit_columns(name, df.schema)
        still_interrupted = sorted(
            set(self.interrupted_partitions(name)) - set(partitions)
        )
        self._write_note(name, _REPLACING_FILE, [*still_interrupted, *partitions])

        # Dynamic overwrite skips partitions with no new rows; a leftover marker file identifies them.
        existing_partitions = set(self.partitions(name)).intersection(partitions)
        partition_paths = [
            self._partition_path(name, partitioning, value)
            for value in existing_partitions
        ]
        for path in partition_paths:
            files.write_text(self.spark, f"{path}/{_SUPERSEDED_FILE}", "")
        replacement_df = df.where(F.expr(partitioning.expression).isin(*partitions))
        writer = _build_writer(replacement_df, partitioning).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path(name))
        for path in partition_paths:
            if files.exists(self.spark, f"{path}/{_SUPERSEDED_FILE}"):
                df.limit(0).write.mode("overwrite").parquet(path)

        self._write_note(name, _REPLACING_FILE, still_interrupted)

    def interrupted_partitions(self, name: str) -> list[int]:
        """List partitions whose overwrite did not complete. Their data may be old, new or missing."""
        return self._read_note(name, _REPLACING_FILE) or []

    def admit_columns(self, name: str, incoming_schema: StructType) -> None:
        """Evolve the table schema by adding new columns (null in existing rows). Reject type changes."""
        schema, partitioning = self._definition(name)
        existing_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }
        for field in incoming_schema:
            incoming_type = field.dataType.simpleString()
            existing_type = existing_types.get(field.name.lower(), incoming_type)
            if existing_type != incoming_type:
                raise TypeError(
                    f"Column {field.name} of {name} is {existing_type}, not {incoming_type}."
                )
        new_fields = [
            field
            for field in incoming_schema
            if field.name.lower() not in existing_types
        ]
        if new_fields:
            self._define(name, StructType([*schema, *new_fields]), partitioning)

    def _is_vacant(self, name: str) -> bool:
        """Return whether the table path contains neither a table nor unrelated files."""
        path = self.path(name)
        has_files = files.exists(self.spark, path) and files.list_sizes(
            self.spark, path
        )
        return not has_files and not self.exists(name)

    def _replace(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None,
        arranged: bool,
    ) -> None:
        if partitioning and partitioning.column in map(str.lower, df.columns):
            raise ValueError(
                f"{name} cannot hold a column {partitioning.column}, which names its folders."
            )
        if self._is_vacant(name):
            _overwrite_folder(self.path(name), df, partitioning, arranged)
        else:
            self._swap_in(name, df, partitioning, arranged)
        self._define(name, df.schema, partitioning)

    def _swap_in(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning | None,
        arranged: bool,
    ) -> None:
        """Overwrite via a staging directory, so the table survives a failed write and ``df`` can read from it."""
        staging = files.TemporaryFolder(self.spark, self.root, "_staging")
        try:
            _overwrite_folder(staging.path, df, partitioning, arranged)
            self._write_note(name, _DEFINITION_FILE, {})
            _write_empty_table(self.spark, self.path(name))
            staging.move_content(self.path(name))
        finally:
            staging.discard()

    def _append(self, name: str, df: DataFrame) -> None:
        partitioning = self.partitioning(name)
        if partitioning == BY_BATCH:
            self.write_batch(name, df)
        else:
            self.admit_columns(name, df.schema)
            _build_writer(df, partitioning).mode("append").parquet(self.path(name))

    def _define(
        self, name: str, schema: StructType, partitioning: Partitioning | None
    ) -> None:
        metadata = {
            "schema": schema.jsonValue(),
            "partitioning": partitioning and asdict(partitioning),
        }
        self._write_note(name, _DEFINITION_FILE, metadata)

    def _definition(self, name: str) -> tuple[StructType, Partitioning | None]:
        metadata = self._read_note(name, _DEFINITION_FILE)
        if not metadata:
            raise TableNotFoundError(f"No table {name} in {self.root}.")
        partitioning = metadata["partitioning"] and Partitioning(
            **metadata["partitioning"]
        )
        return StructType.fromJson(metadata["schema"]), partitioning

    def _partition_path(self, name: str, partitioning: Partitioning, value: int) -> str:
        return f"{self.path(name)}/{partitioning.column}={value}"

    def _read_note(self, name: str, file_name: str) -> dict | list | None:
        text = files.read_text(self.spark, f"{self.path(name)}/{file_name}")
        return json.loads(text) if text else None

    def _write_note(self, name: str, file_name: str, metadata: dict | list) -> None:
        files.write_text(
            self.spark, f"{self.path(name)}/{file_name}", json.dumps(metadata)
        )


def side_table_name(parent_table: str, name: str) -> str:
    """Return the name of a hidden table nested in ``parent_table``. Replacing the parent drops it."""
    return f"{parent_table}/_side/{name}"


def _overwrite_folder(
    path: str, df: DataFrame, partitioning: Partitioning | None, arranged: bool
) -> None:
    if partitioning == BY_BATCH:
        # Write directly to the batch's directory to avoid the shuffle of a partitioned write.
        path = f"{path}/{BY_BATCH.column}=0"
        partitioning = None
    _build_writer(df, partitioning, arranged).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")


def _write_empty_table(spark: SparkSession, path: str) -> None:
    """Truncate a table using an empty partitioned write, which produces no data files."""
    writer = spark.sql("SELECT 0 AS value, 0 AS folder LIMIT 0").write.partitionBy(
        "folder"
    )
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")


def _build_writer(
    df: DataFrame, partitioning: Partitioning | None, arranged: bool = False
) -> DataFrameWriter:
    if partitioning is None:
        return df.write.options(**_PARQUET_OPTIONS)
    output_df = df.withColumn(partitioning.column, F.expr(partitioning.expression))
    if not arranged:
        # Rebalance to limit the files per partition while still splitting large partitions across tasks.
        output_df = output_df.hint("rebalance", partitioning.column)
    return output_df.write.options(**_PARQUET_OPTIONS).partitionBy(partitioning.column)
