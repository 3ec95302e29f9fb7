"""Test helpers for building input tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.sql_files import with_dependency_ctes

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_PRODUCT_SCHEMA = {
    "ProductID": _LONG,
    "ProductName": _TEXT,
    "MakeFlag": _TEXT,
    "Color": _TEXT,
    "SafetyStockLevel": _LONG,
    "ReorderPoint": _LONG,
    "StandardCost": _TEXT,
    "ListPrice": _TEXT,
    "Weight": _TEXT,
    "ProductCategoryName": _TEXT,
    "ProductSubCategoryName": _TEXT,
    "Description": _TEXT,
    "ModifiedDate": _TIME,
}
_HEADER_SCHEMA = {
    "SalesOrderID": _LONG,
    "OrderDate": _TEXT,
    "ShipDate": _TEXT,
    "OnlineOrderFlag": _TEXT,
    "AccountNumber": _TEXT,
    "CustomerID": _LONG,
    "SalesPersonID": _TEXT,
    "Freight": _TEXT,
    "OrderNote": _TEXT,
    "ModifiedDate": _TIME,
}
_LINE_SCHEMA = {
    "SalesOrderDetailID": _LONG,
    "SalesOrderID": _LONG,
    "OrderQty": _LONG,
    "ProductID": _LONG,
    "UnitPrice": _TEXT,
    "UnitPriceDiscount": _TEXT,
    "ModifiedDate": _TIME,
}
_CHANGE_SCHEMA = {"ChangeID": _LONG, "IsDeleted": pa.bool_(), "ReceivedAt": _TIME}

SCHEMAS = {
    "products": _PRODUCT_SCHEMA,
    "sales_order_header": _HEADER_SCHEMA,
    "sales_order_detail": _LINE_SCHEMA,
    "product_changes": _CHANGE_SCHEMA | _PRODUCT_SCHEMA,
    "order_header_changes": _CHANGE_SCHEMA | _HEADER_SCHEMA,
    "order_detail_changes": _CHANGE_SCHEMA | _LINE_SCHEMA,
    "csv_deliveries": {
        "FileID": _LONG,
        "FileName": _TEXT,
        "ReceivedAt": _TIME,
        "FileText": _TEXT,
    },
    "category_rules": {
        "RuleID": _LONG,
        "Priority": pa.int32(),
        "IsExact": pa.bool_(),
        "MatchText": _TEXT,
        "Category": _TEXT,
    },
}

# Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Config key marking a session whose query plans may run Python on the executors.
PYTHON_ALLOWED = "ordermill.tests.pythonAllowed"


def add_part_file(data_dir, table, rows):
    """Append dict rows to a source table as one Parquet part file; missing columns are null."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table]))
    # Write to a hidden file, then rename it, so a running stream never reads a partially written file.
    pq.write_table(arrow_table, table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write all source tables and return the directory path. Tables not provided are written empty."""
    for table in SCHEMAS:
        add_part_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def make_df(spark, schema, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_column_function(spark, column_fn, texts):
    """Apply a column function to each string and return a dict mapping inputs to results."""
    input_df = make_df(spark, "text string", [(text,) for text in texts]).repartition(1)
    return dict(collect_tuples(input_df.select("text", column_fn(input_df.text))))


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def query_reference(data_dir, sql):
    """Run a DuckDB query over the source tables and the library's ``.sql`` files and return its rows."""
    return run_sql(data_dir, with_dependency_ctes(sql))


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).fetchall()


def assert_same_rows(df, expected):
    """Assert that a DataFrame has the expected rows in any order, comparing doubles with a tolerance."""
    is_double = [dtype == "double" for _, dtype in df.dtypes]

    def sort_key(row):
        return [
            (value is None, value)
            for _, value in sorted(zip(is_double, row), key=lambda pair: pair[0])
        ]

    actual = sorted(collect_tuples(df), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(*pair) for pair in zip(row, expected_row, strict=True)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query_name):
    """Assert that a DataFrame matches the result of the named reference ``.sql`` file."""
    assert_same_rows(df, query_reference(data_dir, f"SELECT * FROM {query_name}"))


def list_data_files(table_dir):
    """Return a table's Parquet file names, grouped by partition directory."""
    return {
        part.name: {file.name for file in part.glob("*.parquet")}
        for part in Path(table_dir).glob("*=*")
    }


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
