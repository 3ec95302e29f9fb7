"""Helpers for running vectorized Python UDFs over one column, in Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import ordermill
from ordermill.functions.columns import column, evaluate_once
from ordermill.sources import files
from ordermill.sources.scratch import create_scratch_folder

BatchFunction = Callable[[pa.Array], Mapping[str, Any]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_initialized_contexts: WeakSet[SparkContext] = WeakSet()


def text_or_empty(name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with any input column."""
    return f"_{uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of downstream filters."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, evaluate_once(struct))
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_batch_columns(
    df: DataFrame, input_col: Column, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of ``input_col`` and add the ``schema`` columns, which it returns by name.

    Only ``input_col`` is serialized to Python, so Spark can still prune and filter the other columns.
    """
    prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_struct(batch: pa.Array) -> pa.Array:
        results = batch_fn(batch)
        return pa.StructArray.from_arrays(
            [pa.array(results[f.name], f.type) for f in fields], fields=fields
        )

    return with_struct_fields(df, F.arrow_udf(compute_struct, result_type)(input_col))


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this library to the Python workers, and cap Arrow batches at 2 MB unless a size is configured.

    A batch is unpacked into arrays many times its size, so Spark's default of 64 MB would need
    gigabytes per core. A single text that exceeds the limit is not split.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    package_dir = Path(ordermill.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file_path in (
            *package_dir.rglob("*.py"),
            *package_dir.rglob("license_texts/*.txt"),
        ):
            archive.writestr(
                file_path.relative_to(package_dir.parent).as_posix(),
                file_path.read_bytes(),
            )
    zip_path = f"{create_scratch_folder(spark, 'code')}/ordermill-workers.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _initialized_contexts.add(spark.sparkContext)
