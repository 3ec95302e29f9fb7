"""Tests for the refresh from CSV files, using a dataset small enough to verify by hand."""

import shutil
from datetime import datetime
from decimal import Decimal

import pytest

from ordermill import cli
from ordermill.functions.categories import CATEGORY_RULES, CategoryRule, derive_category
from ordermill.model.layouts import LAYOUTS, LINES
from ordermill.model.publish import (
    CATEGORY,
    LEAD_TIME,
    EXTENDED_PRICE,
    fill_missing_product_attributes,
)
from ordermill.model.sales import SalesData
from ordermill.model.store import LoadError, cast_to_layout
from ordermill.plans.changes.merge import incremental_refresh
from ordermill.plans.fulfilment.lead_times import lead_time_by_category
from ordermill.plans.refresh.full import full_refresh, reports_from_warehouse
from ordermill.plans.refresh.ingest import raw_ingest
from ordermill.plans.refresh.tables import store_order_header
from ordermill.plans.revenue.colors import revenue_by_year_color, top_color_by_year
from ordermill.plans.revenue.orders import order_totals
from ordermill.sources.warehouse import TableNotFoundError, Warehouse
from tests import awkward
from tests.result_columns import RESULT_COLUMNS
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    make_df,
    query_reference,
    collect_tuples,
    write_tables,
)

FILES = {
    "products.csv": """\
ProductID,MakeFlag,Color,SafetyStockLevel,ReorderPoint,StandardCost,ListPrice,Weight,ProductCategoryName,\
ProductSubCategoryName
1,True,Red,100,75,60.5,100,9.5,Bikes,Road Bikes
2,False,Black,4,3,10,25,,,Gloves
3,False,,4,3,abc,10,NULL,,Headsets
4,True,Black,500,375,120,200,2.2,NULL,Gravel Frames
5,,N/A,4,3,1,5,,,Tires and Tubes
6,True,Blue,4,3,1,5,,,Handlebars
7,True,Blue,4,3,1,5,,Bikes,Gloves
8,False,Red,4,3,1,5,,,road frames
9,False,Red,4,3,1,5,,,
""",
    "sales_order_header.csv": """\
SalesOrderID,OrderDate,ShipDate,OnlineOrderFlag,AccountNumber,CustomerID,SalesPersonID,Freight,Row.No
10,2021-06,2021-06-08,True,007,1,,5.5,h1
11,2022-01-07,2022-01-10,False,A-2,2,279.0,2,h2
12,2023-03-06,2023-03-05,False,A-3,3,280,x,h3
13,2024-02-29,not-a-date,True,,4,,1,h4
""",
    "sales_order_detail.csv": """\
SalesOrderID,SalesOrderDetailID,OrderQty,ProductID,UnitPrice,UnitPriceDiscount,Row.No,SalesOrderID_header
10,1,2,1,100,0.5,d1,0
10,2,3,2,25,0,d2,0
11,3,1,1,200,0,d3,0
11,4,1,4,200,0,d4,0
11,5,-1,3,10,0,d5,0
12,6,1,999,50,0,d6,0
12,7,2.0,5,5,0,d7,0
13,8,1,6,oops,0,d8,0
99,9,1,1,1000,0,d9,0
""",
}

EXPECTED_SUMMARY = [
    ("raw_products", 9, None),
    ("raw_sales_order_header", 4, None),
    ("raw_sales_order_detail", 9, None),
    ("store_products", 9, 360.0),
    ("store_sales_order_header", 4, 8.5),
    ("store_sales_order_detail", 9, 1590.0),
    ("publish_product", 9, 360.0),
    ("publish_orders", 9, 1724.0),
    ("colour_revenue", 4, 449.0),
    ("average_lead", 5, 8.0),
]


def write_files(csv_dir, old="", new=""):
    csv_dir.mkdir(exist_ok=True)
    for name, text in FILES.items():
        (csv_dir / name).write_text(text.replace(old, new))
    return str(csv_dir)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed")
    assert_same_rows(
        full_refresh(
            spark, write_files(tmp_path_factory.mktemp("csv")), str(output_dir)
        ),
        EXPECTED_SUMMARY,
    )
    return output_dir


def test_published_products(spark, refreshed):
    products = Warehouse(spark, refreshed).read("publish_product")
    assert_same_rows(
        products.select("ProductID", "MakeFlag", "Color", CATEGORY),
        [
            (1, True, "Red", "Bikes"),
            (2, False, "Black", "Clothing"),
            (3, False, "N/A", "Accessories"),
            (4, True, "Black", "Components"),
            (5, True, "N/A", "Components"),
            (6, True, "Blue", None),
            (7, True, "Blue", "Bikes"),
            (8, False, "Red", None),
            (9, False, "Red", None),
        ],
    )
    assert_same_rows(
        fill_missing_product_attributes(products), collect_tuples(products)
    )


def test_published_orders(spark, refreshed):
    orders = Warehouse(spark, refreshed).read("publish_orders")
    assert "SalesOrderID_header" not in orders.columns
    assert_same_rows(
        orders.select(
            "`Row.No`",
            "`Row.No_header`",
            "AccountNumber",
            "TotalOrderFreight",
            LEAD_TIME,
            EXTENDED_PRICE,
        ),
        [
            ("d1", "h1", "007", Decimal("5.5"), 5, 199),
            ("d2", "h1", "007", Decimal("5.5"), 5, 75),
            ("d3", "h2", "A-2", 2, 1, 200),
            ("d4", "h2", "A-2", 2, 1, 200),
            ("d5", "h2", "A-2", 2, 1, -10),
            ("d6", "h3", "A-3", None, -1, 50),
            ("d7", "h3", "A-3", None, -1, 10),
            ("d8", "h4", None, 1, None, None),
            ("d9", None, None, None, None, 1000),
        ],
    )


def test_reports_are_single_sorted_files(refreshed):
    (colors,), (lead_times,) = (
        (refreshed / name).glob("*.csv") for name in ("colour_revenue", "average_lead")
    )
    # 2022 is a tie, an unknown product has the highest revenue in 2023, and the only 2024 line has a null price.
    assert colors.read_text().splitlines() == [
        "year,Color,revenue",
        "2021,Red,199.0000",
        "2022,Black,200.0000",
        "2023,,50.0000",
        "2024,Blue,0.0000",
    ]
    assert lead_times.read_text().splitlines() == [
        "ProductCategoryName,average_lead_time",
        "Accessories,1.0",
        "Bikes,3.0",
        "Clothing,5.0",
        "Components,0.0",
        ",-1.0",
    ]


def test_downstream_jobs_can_read_refresh_output(spark, refreshed):
    totals = order_totals(spark, str(refreshed)).select(
        "SalesOrderID", "units", "order_total"
    )
    assert_same_rows(
        totals,
        [
            (10, 5, Decimal("279.5")),
            (11, 1, 392),
            (12, 3, 60),
            (13, 1, 1),
            (99, 1, 1000),
        ],
    )


def test_rerun_after_failures_completes_all_outputs(spark, tmp_path, stop_at):
    csv_dir = write_files(tmp_path / "csv")
    output_dir = str(tmp_path / "out")
    for write_number in (7, 2):
        stop_at(write_number)
        with pytest.raises(RuntimeError, match="stopped"):
            full_refresh(spark, csv_dir, output_dir)
    for _ in range(2):
        assert_same_rows(full_refresh(spark, csv_dir, output_dir), EXPECTED_SUMMARY)


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("\n9,False", "\n,False", r"ProductID None \(missing\)"),
        ("10,2,3,2", "10,2,three,2", r"OrderQty 'three' \(not_number\)"),
        ("279.0", "1.5", r"SalesPersonID '1.5' \(not_whole\)"),
        ("2022-01-07", "7 January 2022", r"OrderDate '7 January 2022' \(bad_date\)"),
        ("Freight", "freight", "lacks the columns Freight"),
    ],
)
def test_invalid_input_is_rejected_before_publishing(
    spark, tmp_path, old, new, complaint
):
    with pytest.raises(LoadError, match=complaint):
        full_refresh(
            spark, write_files(tmp_path / "csv", old, new), str(tmp_path / "out")
        )
    assert not list(tmp_path.glob("out/publish_*"))


def test_free_form_dates_reach_downstream_jobs_when_enabled(spark, tmp_path):
    csv_dir = write_files(tmp_path / "csv", "2022-01-07", "7 January 2022")
    output_dir = str(tmp_path / "out")
    assert_same_rows(
        full_refresh(spark, csv_dir, output_dir, free_form_dates=True), EXPECTED_SUMMARY
    )
    assert (2022, "Black", 200) in collect_tuples(top_color_by_year(spark, output_dir))
    assert all(
        "/publish_" in file
        for file in revenue_by_year_color(spark, output_dir).inputFiles()
    )
    assert (
        SalesData(spark, output_dir)
        .current_headers()
        .where("OrderDate IS NULL")
        .isEmpty()
    )


def test_mixed_line_endings_do_not_drop_revenue(spark, tmp_path):
    csv_dir = write_files(tmp_path)
    csv_text = ",".join(LINES.columns) + "\n1,10,1,1,100,0\n2,10,1,1,50,0\r\n"
    (tmp_path / LINES.file_name).write_bytes(csv_text.encode())
    assert ("colour_revenue", 1, 150.0) in collect_tuples(full_refresh(spark, csv_dir))


def test_reports_require_both_published_tables(spark, refreshed, tmp_path):
    assert (
        reports_from_warehouse(spark, str(refreshed)).dtypes
        == RESULT_COLUMNS["reports_from_warehouse"]
    )
    shutil.copytree(refreshed / "publish_orders", tmp_path / "publish_orders")
    with pytest.raises(TableNotFoundError, match="publish_product"):
        reports_from_warehouse(spark, str(tmp_path))


@pytest.mark.parametrize("job", [full_refresh, raw_ingest])
def test_missing_input_directory_or_file_raises(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="No input folder"):
        job(spark, str(tmp_path / "absent"))
    (tmp_path / "products.csv").write_text(FILES["products.csv"])
    with pytest.raises(FileNotFoundError, match="sales_order_header.csv"):
        job(spark, str(tmp_path))


def test_rejected_load_preserves_existing_table(spark, tmp_path):
    def write_headers(order_date):
        rows = [{"SalesOrderID": 1, "CustomerID": 1, "OrderDate": order_date}]
        return write_tables(tmp_path / order_date, sales_order_header=rows)

    store_order_header(spark, write_headers("2024-01"), str(tmp_path / "out"))
    with pytest.raises(LoadError):
        store_order_header(spark, write_headers("soon"), str(tmp_path / "out"))
    stored = Warehouse(spark, tmp_path / "out").read("store_sales_order_header")
    assert collect_tuples(stored.select("OrderDate")) == [(datetime(2024, 1, 1),)]


@pytest.fixture(scope="module")
def awkward_csv_dir(tmp_path_factory):
    """Write the edge-case tables as CSV files with CRLF line endings and alphabetically sorted columns."""
    csv_dir = tmp_path_factory.mktemp("awkward_csv")
    tables = awkward.generate_tables()
    for layout in LAYOUTS:
        header = sorted(tables[layout.name][0])
        records = [
            header,
            *([row[name] for name in header] for row in tables[layout.name]),
        ]
        (csv_dir / layout.file_name).write_bytes(
            awkward.to_csv_text(records, "\r\n").encode()
        )
    return str(csv_dir)


def test_full_then_incremental_refresh_on_edge_case_data(
    spark, awkward_csv_dir, awkward_dir, tmp_path
):
    def assert_table_matches(table, reference):
        published = Warehouse(spark, tmp_path).read(table)
        assert set(published.dtypes) == set(RESULT_COLUMNS[reference])
        assert_same_rows(
            published,
            query_reference(
                awkward_dir, f"SELECT {', '.join(published.columns)} FROM {reference}"
            ),
        )

    full_refresh(spark, awkward_csv_dir, str(tmp_path))
    assert_table_matches("publish_product", "publish_product")
    assert_table_matches("publish_orders", "publish_orders")

    incremental_refresh(spark, awkward_dir, str(tmp_path))
    assert_table_matches("publish_product", "upsert_publish_product")
    assert_table_matches("publish_orders", "merge_publish_orders")

    merged = "merge_publish_orders LEFT JOIN upsert_publish_product USING (ProductID)"
    lead_times = query_reference(
        awkward_dir, f"SELECT {CATEGORY}, avg({LEAD_TIME}) FROM {merged} GROUP BY ALL"
    )
    colors = query_reference(
        awkward_dir,
        f"SELECT year(OrderDate) AS year, Color, coalesce(sum({EXTENDED_PRICE}), 0) AS revenue FROM {merged}"
        " WHERE year IS NOT NULL GROUP BY year, Color"
        " QUALIFY row_number() OVER (PARTITION BY year ORDER BY revenue DESC, Color NULLS LAST) = 1",
    )
    assert_same_rows(lead_time_by_category(spark, str(tmp_path)), lead_times)
    assert_same_rows(top_color_by_year(spark, str(tmp_path)), colors)
    for table_dir in [*tmp_path.glob("raw_*"), *tmp_path.glob("store_*")]:
        shutil.rmtree(table_dir)
    assert_same_rows(
        reports_from_warehouse(spark, str(tmp_path)),
        [("colour_revenue", *row, None) for row in colors]
        + [
            ("average_lead", None, category, None, days)
            for category, days in lead_times
        ],
    )


def test_raw_ingest_profiles_ingested_columns(spark, awkward_csv_dir):
    expected = []
    for layout in LAYOUTS:
        rows = awkward.generate_tables()[layout.name]
        for column in rows[0]:
            values = [
                str(row[column]) for row in rows if row[column] not in awkward.MISSING
            ]
            char_count = None if column == "ModifiedDate" else sum(map(len, values))
            counts = len(rows), len(rows) - len(values), len(set(values)), char_count
            expected.append((layout.raw_table, column, *counts))
    assert_same_rows(raw_ingest(spark, awkward_csv_dir), expected)


def test_header_only_files_produce_empty_outputs(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text.splitlines()[0])
    assert [row.row_count for row in full_refresh(spark, str(tmp_path)).collect()] == [
        0
    ] * 10
    assert {row[2:] for row in collect_tuples(raw_ingest(spark, str(tmp_path)))} == {
        (0, 0, 0, 0)
    }


def test_cast_to_layout_accepts_typed_columns(spark):
    schema = (
        "SalesOrderDetailID int, SalesOrderID long, OrderQty double, ProductID short,"
        " UnitPrice double, UnitPriceDiscount int"
    )
    lines = cast_to_layout(
        make_df(spark, schema, [(1, 2, 3.0, 4, 12345678.5, 0)]), LINES
    )
    assert collect_tuples(lines) == [(1, 2, 3, 4, Decimal("12345678.5"), 0)]
    assert collect_tuples(cast_to_layout(lines, LINES)) == collect_tuples(lines)


def test_category_rules(spark):
    expected = {name: rule.category for rule in CATEGORY_RULES for name in rule.names}
    assert len(expected) == 30
    expected |= {"Frames": "Components", "Old Frames!": "Components"}
    expected |= dict.fromkeys([None, "gloves", "Gloves ", "frames", "Handlebars"])
    assert evaluate_column_function(spark, derive_category, expected) == expected


def test_first_matching_custom_rule_takes_precedence(spark):
    rules = [
        CategoryRule("Safety", names=("Bike Locks",)),
        CategoryRule("Bikes", fragments=("Bike",)),
    ]
    expected = {"Bike Locks": "Safety", "Road Bikes": "Bikes", "Gloves": None}
    assert (
        evaluate_column_function(
            spark, lambda col: derive_category(col, rules), expected
        )
        == expected
    )


def test_command_line(spark, tmp_path, awkward_dir, capsys):
    cli.main(
        [
            "full_refresh",
            write_files(tmp_path / "csv"),
            str(tmp_path / "out"),
            "--save",
            str(tmp_path / "sums"),
        ]
    )
    assert "colour_revenue" in capsys.readouterr().out
    assert_same_rows(spark.read.parquet(str(tmp_path / "sums")), EXPECTED_SUMMARY)

    cli.main(
        [
            "top_products_by_category",
            awkward_dir,
            "--count",
            "1",
            "--save",
            str(tmp_path / "best"),
        ]
    )
    assert {
        row.revenue_rank for row in spark.read.parquet(str(tmp_path / "best")).collect()
    } == {1}

    cli.main(
        [
            "stream_late_changes",
            awkward_dir,
            str(tmp_path / "out"),
            "--files-per-batch",
            "1",
        ]
    )
    assert Warehouse(spark, tmp_path / "out").exists("late_changes")
