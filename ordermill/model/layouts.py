"""Schemas and column parsing rules for the three exported files."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column

from ordermill.functions import parsing
from ordermill.functions.dates import parse_date, parse_timestamp
from ordermill.functions.free_form_dates import parse_free_form_date
from ordermill.functions.money import MONEY


@dataclass(frozen=True)
class ColumnType:
    """A column's Spark type, parser and validation rules for strict loads.

    ``parse`` returns null for unparseable text, which is a validation error if ``unreadable``
    specifies a reason code. A missing value is an error if the type is ``required``.
    """

    spark_type: str
    parse: Callable[[Column], Column]
    unreadable: str | None = None
    required: bool = False


REQUIRED_INTEGER = ColumnType(
    "bigint", parsing.parse_integer, "not_number", required=True
)
OPTIONAL_INTEGER = ColumnType("bigint", parsing.parse_whole_number, "not_whole")
AMOUNT = ColumnType(MONEY, parsing.parse_money)
DOUBLE = ColumnType("double", parsing.parse_double)
BOOLEAN = ColumnType("boolean", parsing.parse_flag)
TEXT = ColumnType("string", parsing.null_if_missing)
STRICT_DATE = ColumnType("timestamp_ntz", parse_date, "bad_date")
LENIENT_DATE = ColumnType("timestamp_ntz", parse_date)

# Optional non-string columns that may appear in any file.
EXTRA_COLUMN_TYPES = {"ModifiedDate": ColumnType("timestamp_ntz", parse_timestamp)}


@dataclass(frozen=True, eq=False)
class Layout:
    """The schema of an exported file. All ``columns`` must be present; ``optional`` and unlisted ones are allowed.

    ``control_column`` is the amount summed as a control total to reconcile a load. ``change_feed``
    names the table of changes made since the export.
    """

    name: str
    key: str
    columns: Mapping[str, ColumnType]
    optional: tuple[str, ...]
    control_column: str
    change_feed: str

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def store_table(self) -> str:
        return f"store_{self.name}"

    def with_free_form_dates(self) -> "Layout":
        """Return a copy of the layout that also accepts dates such as ``5 March 2024``."""
        columns = {
            name: (
                replace(column_type, parse=parse_free_form_date)
                if column_type.parse is parse_date
                else column_type
            )
            for name, column_type in self.columns.items()
        }
        return replace(self, columns=columns)


PRODUCTS = Layout(
    name="products",
    key="ProductID",
    columns={
        "ProductID": REQUIRED_INTEGER,
        "MakeFlag": BOOLEAN,
        "Color": TEXT,
        "SafetyStockLevel": REQUIRED_INTEGER,
        "ReorderPoint": REQUIRED_INTEGER,
        "StandardCost": AMOUNT,
        "ListPrice": AMOUNT,
        "Weight": DOUBLE,
        "ProductCategoryName": TEXT,
        "ProductSubCategoryName": TEXT,
    },
    optional=("ProductName", "Description"),
    control_column="ListPrice",
    change_feed="product_changes",
)

HEADERS = Layout(
    name="sales_order_header",
    key="SalesOrderID",
    columns={
        "SalesOrderID": REQUIRED_INTEGER,
        "OrderDate": STRICT_DATE,
        "ShipDate": LENIENT_DATE,
        "OnlineOrderFlag": BOOLEAN,
        "AccountNumber": TEXT,
        "CustomerID": REQUIRED_INTEGER,
        "SalesPersonID": OPTIONAL_INTEGER,
        "Freight": AMOUNT,
    },
    optional=("OrderNote",),
    control_column="Freight",
    change_feed="order_header_changes",
)

LINES = Layout(
    name="sales_order_detail",
    key="SalesOrderDetailID",
    columns={
        "SalesOrderDetailID": REQUIRED_INTEGER,
        "SalesOrderID": REQUIRED_INTEGER,
        "OrderQty": REQUIRED_INTEGER,
        "ProductID": REQUIRED_INTEGER,
        "UnitPrice": AMOUNT,
        "UnitPriceDiscount": AMOUNT,
    },
    optional=(),
    control_column="UnitPrice",
    change_feed="order_detail_changes",
)

LAYOUTS = (PRODUCTS, HEADERS, LINES)
