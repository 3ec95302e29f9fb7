"""Read access to a sales data directory at each layer, from raw to published."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.dates import is_month_only
from ordermill.model.layouts import (
    HEADERS,
    LAYOUTS,
    LINES,
    PRODUCTS,
    TEXT,
    EXTRA_COLUMN_TYPES,
    Layout,
)
from ordermill.model.publish import (
    ORDER_TABLE,
    PRODUCT_TABLE,
    join_orders_weighted,
    fill_missing_product_attributes,
    join_orders,
    with_lead_time,
)
from ordermill.model.store import cast_to_layout
from ordermill.operators.counted import with_row_weight
from ordermill.operators.joins import lookup_join
from ordermill.operators.versions import apply_changes, get_latest_rows
from ordermill.sources import files
from ordermill.sources.warehouse import Warehouse

MONTH_ONLY = "is_month_only"

_LAYOUTS_BY_NAME = {layout.name: layout for layout in LAYOUTS}
_FREE_FORM_MARKER = f"{HEADERS.store_table}/_free_form_dates"


class SalesData:
    """Lazy DataFrames over the tables in ``data_dir``. This class never writes data or rejects rows.

    The directory contains either source tables or a warehouse. A source table is ``<name>.parquet``,
    with required integers as longs and other exported values as strings, and all downstream layers
    are derived from it. In a warehouse, each layer is read from its own table, so the store layer
    includes appended deliveries and the published layer includes merged changes.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._warehouse = Warehouse(spark, self.data_dir)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a source table unchanged, or a raw warehouse table converted to the source schema."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def stored(self, layout: Layout) -> DataFrame:
        """Return all typed rows of the layout's table."""
        if self._holds(layout.store_table):
            return _with_optional_columns(
                self._warehouse.read(layout.store_table), layout
            )
        return cast_to_layout(self.table(layout.name), layout)

    def current(self, layout: Layout) -> DataFrame:
        """Return the latest typed row for each key of the layout's table."""
        if self._holds(layout.store_table):
            return get_latest_rows(self.stored(layout), layout.key)
        return cast_to_layout(
            get_latest_rows(self.table(layout.name), layout.key), layout
        )

    def changes(self, layout: Layout) -> DataFrame:
        """Return the typed change feed of the layout's table."""
        return cast_to_layout(self.table(layout.change_feed), layout)

    def corrected(self, layout: Layout) -> DataFrame:
        """Return the typed rows of the layout's table with its change feed applied."""
        return apply_changes(self.stored(layout), self.changes(layout), layout.key)

    def products(self) -> DataFrame:
        """Return the published product rows."""
        if self._holds(PRODUCT_TABLE):
            return _with_optional_columns(self._warehouse.read(PRODUCT_TABLE), PRODUCTS)
        return fill_missing_product_attributes(self.stored(PRODUCTS))

    def orders(self) -> DataFrame:
        """Return the published order lines."""
        if self._holds(ORDER_TABLE):
            return self._warehouse.read(ORDER_TABLE)
        return join_orders(self.stored(LINES), self.stored(HEADERS))

    def counted_orders(self, *header_columns: str) -> DataFrame:
        """Return the published order lines as weighted rows, with at least the given header columns."""
        if self._holds(ORDER_TABLE):
            return with_row_weight(self.orders())
        return join_orders_weighted(
            self.stored(LINES), self.stored(HEADERS), *header_columns
        )

    def is_published(self) -> bool:
        """Return whether order lines are read from a published table, already joined to their headers."""
        return self._holds(ORDER_TABLE)

    def line_count(self) -> int:
        """Count the order lines a report reads. Uses file footer metadata, so no rows are scanned."""
        return (self.orders() if self.is_published() else self.stored(LINES)).count()

    def current_orders(self) -> DataFrame:
        """Join the latest lines and headers into the published schema, with one row per line."""
        return join_orders(self.current(LINES), self.current(HEADERS), lookup_join)

    def current_headers(self) -> DataFrame:
        """Return the latest typed header for each order, with its lead time and ``is_month_only`` flag."""
        return with_lead_time(
            self.typed_with_precision(
                get_latest_rows(self.table(HEADERS.name), HEADERS.key)
            )
        )

    def typed_with_precision(self, raw_headers: DataFrame) -> DataFrame:
        """Cast headers as in the store layer, flagging order dates with an imputed day in ``is_month_only``."""
        is_free_form = files.exists(self.spark, self._warehouse.path(_FREE_FORM_MARKER))
        flagged_headers = raw_headers.withColumn(
            MONTH_ONLY, is_month_only(F.col("OrderDate"))
        )
        return cast_to_layout(
            flagged_headers, HEADERS.with_free_form_dates() if is_free_form else HEADERS
        )

    def fingerprint(self, layout: Layout) -> str:
        """Return a fingerprint that changes whenever the input files of ``stored`` change."""
        return files.fingerprint(self.spark, self.stored(layout).inputFiles())

    @cached_property
    def _has_sources(self) -> bool:
        return any(
            files.exists(self.spark, f"{self.data_dir}/{name}.parquet")
            for name in _LAYOUTS_BY_NAME
        )

    def _holds(self, table: str) -> bool:
        return not self._has_sources and self._warehouse.exists(table)

    def _open(self, name: str) -> DataFrame:
        source_path = f"{self.data_dir}/{name}.parquet"
        if files.exists(self.spark, source_path):
            return self.spark.read.parquet(source_path)
        if (layout := _LAYOUTS_BY_NAME.get(name)) and self._warehouse.exists(
            layout.raw_table
        ):
            return _to_source_schema(self._warehouse.read(layout.raw_table), layout)
        raise FileNotFoundError(f"No table {name} in {self.data_dir}.")


def write_free_form_marker(warehouse: Warehouse) -> None:
    """Record that the stored headers use free-form date parsing. The marker file is removed with the table."""
    files.write_text(warehouse.spark, warehouse.path(_FREE_FORM_MARKER), "")


def _to_source_schema(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Convert an all-string raw table to the source table schema."""
    column_types = {
        name: column_type
        for name, column_type in layout.columns.items()
        if column_type.required
    } | EXTRA_COLUMN_TYPES
    parsed = {
        name: column_type.parse(F.col(name))
        for name, column_type in column_types.items()
        if name in raw_df.columns
    }
    return _with_optional_columns(raw_df.withColumns(parsed), layout)


def _with_optional_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Add any missing optional columns as typed nulls."""
    column_types = dict.fromkeys(layout.optional, TEXT) | EXTRA_COLUMN_TYPES
    missing = {
        name: F.lit(None).cast(column_type.spark_type)
        for name, column_type in column_types.items()
        if name not in df.columns
    }
    return df.withColumns(missing)
