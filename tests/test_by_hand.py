"""Test the jobs against hand-calculated results for a small synthetic sales dataset.

The dataset includes duplicate, unknown and unsold products, an orphaned order line, a return, a
month-only date, malformed values, and a tie for the top colour in both years.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermill.jobs import JOBS
from tests.support import assert_same_rows, write_tables

DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
# Friday through Tuesday.
DAYS = [
    date(2023, 12, 29),
    date(2023, 12, 30),
    date(2023, 12, 31),
    JAN,
    date(2024, 1, 2),
]
RECOLORED = datetime(2024, 1, 2)
WITHDRAWN = datetime(2024, 1, 3)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_change(change_id, timestamp, row, deleted=False, **overrides):
    return (
        row
        | overrides
        | {
            "ChangeID": change_id,
            "IsDeleted": deleted,
            "ReceivedAt": timestamp,
            "ModifiedDate": timestamp,
        }
    )


LINE_COLUMNS = (
    "SalesOrderDetailID SalesOrderID OrderQty ProductID UnitPrice UnitPriceDiscount"
)
PRODUCTS = table(
    "ProductID Color ProductCategoryName ProductSubCategoryName StandardCost ListPrice"
    " SafetyStockLevel ReorderPoint MakeFlag",
    (1, "red ", "Bikes", "Gloves", "6", "10", 10, 3, "1"),
    *[(2, "Red", None, "Gloves", "25", "20", 1, 1, "0")] * 2,
    (3, None, None, "Bells", "12,50", None, 1, 1, None),
)
HEADERS = table(
    "SalesOrderID OrderDate ShipDate OnlineOrderFlag AccountNumber CustomerID SalesPersonID Freight OrderNote",
    (1, "2023-12-29", "2024-01-01", "0", "A", 1, "7", "1", "é,\n"),
    (2, "2024-01", "2024-01-09", "0", "A", 2, "7.0", "2", None),
    (3, "1/2/2024", "pending", "1", None, 1, None, None, None),
    (4, None, None, None, "B", 3, None, None, None),
)
LINES = table(
    LINE_COLUMNS,
    (1, 1, 2, 1, "10", "0"),
    (2, 1, 1, 2, "20", "10"),
    (3, 2, 3, 1, "12", "0"),
    (4, 2, 1, 9, "24", "0"),
    (5, 3, -1, 1, "12", "0"),
    (6, 8, 1, 1, "oops", "0"),
)
SOURCE_TABLES = {
    "products": PRODUCTS,
    "sales_order_header": HEADERS,
    "sales_order_detail": LINES,
    "product_changes": [
        make_change(1, RECOLORED, PRODUCTS[0], Color="Blue"),
        make_change(2, WITHDRAWN, PRODUCTS[0], Color="Blue"),
        make_change(3, WITHDRAWN, PRODUCTS[3], deleted=True),
    ],
    "order_header_changes": [
        make_change(1, datetime(2024, 2, 10), HEADERS[2], deleted=True)
    ]
    * 2,
    "order_detail_changes": [
        make_change(2, datetime(2024, 1, 15), LINES[0], OrderQty=3),
        make_change(3, datetime(2024, 1, 15), LINES[3]),
        make_change(1, datetime(2024, 2, 1), LINES[0], OrderQty=9),
    ],
    "category_rules": table(
        "RuleID Priority IsExact MatchText Category",
        (1, None, False, "l", "Last"),
        (2, 5, True, "Gloves", "Hands"),
        (3, 5, False, "love", "Tied"),
    ),
}

# PageRank of the star graph's centre after ten iterations; it converges to 0.9 / 1.85.
CENTRE_PAGERANK = 0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * 0.85**10
BY_SUBCATEGORY = [
    (2023, "Bikes", "Gloves", 1, 1, 2, 20, 1),
    (2023, "Clothing", "Gloves", 2, 1, 2, 20, 1),
    (2024, "Bikes", "Gloves", 2, 2, 2, 24, 6),
    (2024, None, None, 1, 1, 1, 24, 6),
    (None, "Bikes", "Gloves", 1, 1, 1, 0, None),
]

JOB_OPTIONS = dict.fromkeys(
    ("products_bought_together", "frequent_product_sets", "product_copurchase_rank"),
    {"min_orders": 1},
)
EXPECTED = {
    "export_orders_csv": [
        (2023, 2, 30, 0, 1, 6),
        (2024, 3, 48, 1, 1, 0),
        (None, 1, 0, 1, 0, 0),
    ],
    "table_write_modes": [
        (1, "fail", "written", 6, 7, 78),
        (2, "append", "written", 9, 20, 122),
        (3, "fail", "refused", 9, 20, 122),
        (4, "replace", "written", 3, 13, 44),
    ],
    "coercion_loss_report": [
        ("products", "StandardCost", "12,50", "nulled", 1, 1 / 4),
        ("products", "MakeFlag", None, "made_true", 1, 1 / 4),
        ("sales_order_header", "ShipDate", "pending", "nulled", 1, 1 / 4),
        ("sales_order_header", "OnlineOrderFlag", None, "made_true", 1, 1 / 4),
        ("sales_order_detail", "UnitPrice", "oops", "nulled", 1, 1 / 6),
    ],
    "category_fill_audit": [
        ("Gloves", "Bikes", "contradicted", 1, 4, 44),
        ("Gloves", "Clothing", "derived", 2, 2, 20),
        ("Bells", None, "unmapped", 1, 0, 0),
    ],
    "month_only_date_impact": [
        ("Bikes", 1, 1, 3.5, 1, 6),
        ("Clothing", 2, 0, 1, 1, None),
        (None, 0, 1, 6, None, 6),
    ],
    "estimate_order_days": [(2, JAN, 6, JAN, 6)],
    "primary_key_check": [("products", 2, 2, 1)],
    "foreign_key_check": [
        ("line_without_header", 8, 1, 0),
        ("line_without_product", 9, 1, 24),
        ("header_without_lines", 4, 1, None),
        ("product_without_lines", 3, 1, None),
    ],
    "label_variants": [("Color", "red ", 1, 4, 44, "Red")],
    "revenue_reconciliation": [
        ("stored", 6, 1, 78),
        ("header_fanout", 0, 0, 0),
        ("product_fanout", 1, 0, 10),
        ("undated", 1, 1, 0),
        ("reported", 6, 0, 88),
    ],
    "order_line_exceptions": [(2, "below_cost", 2, 20), (6, "unpriced", 1, 0)],
    "product_history": [
        (1, 1, "red ", "Bikes", 6, 10, None, RECOLORED),
        (1, 2, "Blue", "Bikes", 6, 10, RECOLORED, None),
        (2, 1, "Red", "Clothing", 25, 20, None, None),
        (3, 1, "N/A", None, None, None, None, WITHDRAWN),
    ],
    "color_revenue_as_ordered": [
        (2023, "red ", 1, 20, True),
        (2023, "Red", 1, 10, False),
        (2024, "red ", 1, 36, True),
        (2024, None, 1, 24, False),
        (2024, "Blue", 1, -12, False),
    ],
    "publish_orders_diff": [
        (1, "changed", 1, 1, 20, 30),
        (5, "changed", 1, 1, -12, -12),
    ],
    "restate_color_revenue": [
        (2023, "red ", 20, 0, -20, False, False),
        (2023, "Red", 20, 20, 0, True, False),
        (2023, "Blue", 0, 30, 30, False, True),
        (2024, "red ", 24, 0, -24, True, False),
        (2024, None, 24, 24, 0, False, False),
        (2024, "Blue", 0, 36, 36, False, True),
    ],
    "incremental_refresh": [
        ("publish_product", 3, 50),
        ("publish_orders", 6, 88),
        ("colour_revenue", 2, 66),
        ("average_lead", 3, 10.5),
    ],
    "reload_order_year": [(DEC, 2, 1, 30), (JAN, 2, 1, 60), (None, 1, 1, 0)],
    "month_end_close": [
        (JAN, DEC, 2, 40, 10),
        (JAN, JAN, 3, 48, None),
        (FEB, DEC, 2, 40, 0),
        (FEB, JAN, 2, 60, 12),
    ],
    "revenue_rollup": [
        (0, None, None, None, 7, 4, 8, 88, 3),
        (1, 2023, None, None, 3, 1, 4, 40, 1),
        (1, 2024, None, None, 3, 2, 3, 48, 6),
        (1, None, None, None, 1, 1, 1, 0, None),
        *(
            (2, year, category, None, *metrics)
            for year, category, _, *metrics in BY_SUBCATEGORY
        ),
        *((3, *row) for row in BY_SUBCATEGORY),
    ],
    "daily_revenue_trend": [
        *zip(
            ["Bikes"] * 5,
            DAYS,
            [20, 0, 0, 36, -12],
            [20, 20, 20, 56, 44],
            [20, 20, 20, 36, 24],
        ),
        *zip(["Clothing"] * 5, DAYS, [20, 0, 0, 0, 0], [20] * 5, [20, 20, 20, 0, 0]),
        *zip([None] * 5, DAYS, [0, 0, 0, 24, 0], [0, 0, 0, 24, 24], [0, 0, 0, 24, 24]),
    ],
    "revenue_by_year_color": [
        (2023, "Red", 20, 2, 0),
        (2023, "red ", 20, 1, 0),
        (2024, "red ", 24, 2, 0),
        (2024, None, 24, 1, 0),
        (None, "red ", 0, 1, 1),
    ],
    "color_share_by_year": [
        (2023, "Red", 20, 1, 0.5, 0, None, None),
        (2023, "red ", 20, 2, 0.5, 0, None, None),
        (2024, "red ", 24, 1, 0.5, 0, 20, 0.2),
        (2024, None, 24, 2, 0.5, 0, None, None),
    ],
    "top_products_by_category": [
        (2023, "Bikes", 1, 1, 2, 20, 1),
        (2023, "Clothing", 1, 2, 2, 20, 1),
        (2024, "Bikes", 1, 1, 2, 24, 1),
        (2024, None, 1, 9, 1, 24, 1),
    ],
    "order_totals": [
        (1, 1, datetime(2023, 12, 29), 1, 2, 0, 2, 3, 30, 1, 31),
        (2, 2, datetime(2024, 1, 1), 6, 2, 0, 2, 4, 60, 2, 62),
        (3, 1, datetime(2024, 1, 2), None, 1, 0, 1, -1, -12, None, -12),
        (8, None, None, None, 1, 1, 1, 1, 0, None, 0),
    ],
    "freight_allocation": [
        (1, 1, 1, 1, Decimal("0.6667")),
        (2, 1, 2, 1, Decimal("0.3333")),
        (3, 2, 1, 2, Decimal("1.2")),
        (4, 2, 9, 2, Decimal("0.8")),
        (5, 3, 1, None, None),
        (6, 8, 1, None, None),
    ],
    "salesperson_ranking": [
        (2023, 7, 1, 1, 30, 10, 0.25, 1),
        (2024, 7, 1, 1, 60, 0, 0, 1),
    ],
    "price_waterfall": [
        (2023, "Bikes", False, 1, 0, 20, 0, 0, 20, 12, 8, 0.4),
        (2023, "Clothing", False, 2, 0, 40, 0, 20, 20, 50, -30, -1.5),
        (2024, "Bikes", False, 1, 0, 30, -6, 0, 36, 18, 18, 0.5),
        (2024, "Bikes", True, 1, 0, -10, 2, 0, -12, -6, -6, 0.5),
        (2024, None, False, 0, 1, 0, 0, 0, 0, 0, 0, None),
        (None, "Bikes", None, 0, 1, 0, 0, 0, 0, 0, 0, None),
    ],
    "price_volume_bridge": [
        (2024, "Bikes", 20, 36, 10, 6, 0, 0),
        (2024, "Clothing", 20, 0, 0, 0, 0, -20),
        (2024, None, 0, 24, 0, 0, 24, 0),
    ],
    "lead_time_percentiles": [
        ("Bikes", False, 2, 2, 1, 1, 6, 6, 6),
        ("Clothing", False, 2, 2, *[1] * 5),
        (None, False, 1, 1, *[6] * 5),
        ("Bikes", True, 1, 0, *[None] * 5),
        ("Bikes", None, 1, 0, *[None] * 5),
    ],
    "on_time_shipping": [
        (DEC, False, 1, 0, 0, 1, 0, 1),
        (JAN, False, 1, 0, 1, 0, 0, None),
        (JAN, True, 1, 1, 0, 0, 0, None),
    ],
    "open_order_backlog": [
        *zip(
            DAYS,
            [1, 0, 0, 1, 1],
            [0, 0, 0, 1, 0],
            [1, 1, 1, 1, 2],
            [30, 30, 30, 60, 48],
        )
    ],
    "fill_category_by_rule_table": [
        (1, "Gloves", "Bikes", None),
        *[(2, "Gloves", "Hands", 2)] * 2,
        (3, "Bells", "Last", 1),
    ],
    "product_abc_classes": [
        (1, 44, 1, 44 / 78, "A"),
        (9, 24, 2, 68 / 78, "A"),
        (2, 10, 3, 1, "B"),
    ],
    "reorder_point_review": [
        (1, 3, 10, 5, 5, JAN, "over_reorder_point"),
        *[(2, 1, 1, 1, 1, DAYS[0], "covered")] * 2,
        (3, 1, 1, 0, 0, None, "unsold"),
    ],
    "link_customer_accounts": [(1, 1, 2, 1), (2, 1, 2, 1), (3, 3, 1, 1)],
    "match_returns_to_sales": [(5, 1, 1, -1, 1, 10, 2)],
    "customer_value": [(1, 0, 2, 18, 3, 3, 1), (2, 1, 1, 60, 1, 1, 3)],
    "customer_cohort_retention": [
        (DEC, 0, 1, 1, 1, 30),
        (DEC, 1, 1, 1, 1, -12),
        (JAN, 0, 1, 1, 1, 60),
    ],
    "products_bought_together": [
        (1, 2, 1, 3, 1, 1 / 3, 1, 1),
        (1, 9, 1, 3, 1, 1 / 3, 1, 1),
    ],
    "frequent_product_sets": [("1,2", 2, 1, 1 / 3), ("1,9", 2, 1, 1 / 3)],
    "product_copurchase_rank": [
        (1, 2, 2, CENTRE_PAGERANK),
        *((leaf, 1, 1, (1 - CENTRE_PAGERANK) / 2) for leaf in (2, 9)),
    ],
    "stream_top_color_by_year": [(2023, "Red", 20), (2024, "red ", 24)],
    "stream_lead_time_by_category": [
        ("Bikes", 2, 3.5),
        ("Clothing", 2, 1),
        (None, 1, 6),
    ],
    "stream_order_status": [(3, 1, 1, "deleted", None, None, None)],
    "stream_late_changes": [(date(2024, 1, 15), 2, 0, 0, 0), (FEB, 1, 0, 0, 0)],
}


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Run the selected test cases concurrently, since each small job uses only one core."""
    data_dir = write_tables(tmp_path_factory.mktemp("shop"), **SOURCE_TABLES)

    def assert_job_output(name):
        assert_same_rows(
            JOBS[name](spark.newSession(), data_dir, **JOB_OPTIONS.get(name, {})),
            EXPECTED[name],
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_the_shop
    ]
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(assert_job_output, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_the_shop(checks, name):
    checks[name].result()


def test_price_outliers_differ_from_median_by_more_than_factor_of_three(
    spark, tmp_path
):
    prices = ["0", None, "2.9999", "3", "9", "9", "27", "27.0001"]
    lines = table(
        LINE_COLUMNS,
        *((line_id, 1, 1, 1, price, "0") for line_id, price in enumerate(prices)),
    )
    outliers_df = JOBS["price_outlier_lines"](
        spark, write_tables(tmp_path, sales_order_detail=lines)
    )
    assert_same_rows(
        outliers_df,
        [
            (2, 1, Decimal("2.9999"), 9, 6, "low"),
            (7, 1, Decimal("27.0001"), 9, 6, "high"),
        ],
    )


def test_elasticity_is_minus_two_when_units_quadruple_at_half_price(spark, tmp_path):
    dealer_lines = [(1, 1, 2, 1, "10", "0"), (2, 1, 8, 1, "10", "5")]
    online_lines = [(3, 3, 1, 1, "10", "0"), (4, 3, 2, 1, "11", "1")]
    tables = SOURCE_TABLES | {
        "sales_order_detail": table(
            LINE_COLUMNS, *(dealer_lines + online_lines) * 15, (5, 1, 1, 2, "9", "0")
        )
    }
    assert_same_rows(
        JOBS["price_elasticity"](spark, write_tables(tmp_path, **tables)),
        [
            ("Bikes", False, 30, -2, math.log(2), 1),
            ("Bikes", True, 30, None, None, None),
            ("Clothing", False, 2, None, None, None),
        ],
    )


def test_sliding_revenue_deduplicates_redelivered_line_in_all_seven_windows(
    spark, tmp_path
):
    lines = [LINES[1] | {"ModifiedDate": datetime(2024, 1, 10)}] * 2 + LINES
    result_df = JOBS["stream_sliding_revenue"](
        spark, write_tables(tmp_path, **SOURCE_TABLES | {"sales_order_detail": lines})
    )
    windows = [
        (datetime(2024, 1, day), datetime(2024, 1, day + 7)) for day in range(4, 11)
    ]
    assert_same_rows(result_df, [(start, "Red", end, 2, 20) for start, end in windows])
