"""Test approximate aggregations against exact results, and models against held-out data."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from ordermill.plans.fulfilment.order_days import estimate_order_days
from ordermill.plans.fulfilment.prediction import predict_lead_time
from ordermill.plans.products.categories import predict_missing_category
from ordermill.plans.products.forecast import forecast_category_demand, forecast_demand
from ordermill.plans.quality.keys import approx_hot_keys
from ordermill.plans.revenue.categories import approx_line_revenue_quantiles
from ordermill.plans.revenue.colors import approx_customers_by_year_color
from tests.support import (
    assert_same_rows,
    make_df,
    query_reference,
    collect_tuples,
    write_tables,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts(spark, data_dir):
    exact = query_reference(
        data_dir,
        "SELECT year, Color, count(*), count(DISTINCT CustomerID), count(DISTINCT SalesOrderID)"
        " FROM product_lines WHERE year IS NOT NULL GROUP BY ALL",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_customers_by_year_color(spark, data_dir))
    }
    assert set(estimates) == {row[:3] for row in exact}
    errors = [
        (abs(estimate - count), count)
        for row in exact
        for estimate, count in zip(estimates[row[:3]], row[3:])
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.9


def test_approx_quantiles(spark, data_dir):
    exact = query_reference(
        data_dir,
        "SELECT year, ProductCategoryName, count(*), list(line_revenue ORDER BY line_revenue)"
        " FROM product_lines WHERE year IS NOT NULL AND TotalLineExtendedPrice IS NOT NULL GROUP BY ALL",
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(approx_line_revenue_quantiles(spark, data_dir))
    }
    assert set(estimates) == {row[:3] for row in exact}
    for year, category, count, values in exact:
        for quantile, estimate in zip(
            (0.5, 0.9, 0.99), estimates[year, category, count]
        ):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = math.ceil((quantile + 0.002) * count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_hot_keys(spark, data_dir):
    hot_keys = collect_tuples(approx_hot_keys(spark, data_dir))
    for key_column, table in {
        "ProductID": "sales_order_detail",
        "CustomerID": "sales_order_header",
    }.items():
        exact = dict(
            query_reference(
                data_dir, f"SELECT {key_column}, count(*) FROM {table} GROUP BY ALL"
            )
        )
        row_count = sum(exact.values())
        estimates = {
            key: estimate
            for column, key, estimate, total in hot_keys
            if (column, total) == (key_column, row_count)
        }
        assert {
            key for key, count in exact.items() if count >= 0.01 * row_count
        } <= set(estimates)
        for key, estimate in estimates.items():
            assert exact[key] >= 0.005 * row_count
            assert abs(estimate - exact[key]) <= 0.0025 * row_count


def test_category_predictions(spark, data_dir, sample_dir):
    result = predict_missing_category(spark, data_dir)
    expected = query_reference(
        data_dir,
        "SELECT ProductID, if(ProductCategoryName IS NULL, 'unlabeled', if(ProductID % 5 = 0, 'test', 'train')),"
        " ProductCategoryName FROM filled_products WHERE ChangeID IS NULL AND is_current",
    )
    assert_same_rows(
        result.select("ProductID", "split", "ProductCategoryName"), expected
    )
    rows = result.collect()
    label_counts = Counter(
        row.ProductCategoryName for row in rows if row.split == "train"
    )
    assert all(
        row.predicted_category in label_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    if data_dir == sample_dir:
        held_out = [row for row in rows if row.split == "test"]
        baseline_accuracy = np.mean(
            [
                row.ProductCategoryName == max(label_counts, key=label_counts.get)
                for row in held_out
            ]
        )
        assert (
            np.mean(
                [row.ProductCategoryName == row.predicted_category for row in held_out]
            )
            >= baseline_accuracy + 0.4
        )


def test_category_model_handles_high_cardinality_labels(spark, tmp_path):
    defaults = {"SafetyStockLevel": 1, "ReorderPoint": 1}
    products = [
        defaults
        | {
            "ProductID": i,
            "ProductName": f"Model{i} kind{i // 7}",
            "ProductCategoryName": f"Label {i // 7}",
        }
        for i in range(7 * 1200)
    ]
    held_out = predict_missing_category(
        spark, write_tables(tmp_path, products=products)
    ).where("split = 'test'")
    assert [
        row.predicted_category == row.ProductCategoryName for row in held_out.collect()
    ] == [True] * 1680


def test_lead_time_predictions(spark, data_dir, sample_dir):
    result = predict_lead_time(spark, data_dir)
    expected = query_reference(
        data_dir,
        "SELECT SalesOrderID, if(LeadTimeInBusinessDays >= 0, if(year(OrderDate) < 2024, 'train', 'test'),"
        " 'unlabeled'), LeadTimeInBusinessDays FROM timed_headers"
        " WHERE ChangeID IS NULL AND is_current AND OrderDate IS NOT NULL AND NOT is_month_only",
    )
    assert_same_rows(result.drop("predicted_days"), expected)
    rows = collect_tuples(result)
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    if data_dir == sample_dir:
        train_mean = np.mean([days for _, split, days, _ in rows if split == "train"])
        actual, predicted = np.array([row[2:] for row in rows if row[1] == "test"]).T
        assert (
            np.abs(actual - predicted).mean()
            <= 0.8 * np.abs(actual - train_mean).mean()
        )


def test_imputed_order_dates_match_mean_lead_time(spark, sample_dir):
    ((expected_mean,),) = query_reference(
        sample_dir,
        "SELECT avg(LeadTimeInBusinessDays) FROM timed_headers WHERE ChangeID IS NULL AND NOT is_month_only",
    )
    means = (
        estimate_order_days(spark, sample_dir)
        .groupBy()
        .avg("LeadTimeInBusinessDays", "estimated_lead_time")
    )
    month_start_mean, imputed_mean = means.first()
    assert month_start_mean > 2 * expected_mean
    assert imputed_mean == pytest.approx(expected_mean, rel=0.1)


def test_models_handle_empty_and_single_row_training_sets(spark, tmp_path):
    def get_predictions(product_id, order_date):
        data_dir = write_tables(
            tmp_path / order_date,
            products=[
                {
                    "ProductID": product_id,
                    "SafetyStockLevel": 0,
                    "ReorderPoint": 0,
                    "ProductCategoryName": "X",
                }
            ],
            sales_order_header=[
                {
                    "SalesOrderID": 1,
                    "CustomerID": 1,
                    "OrderDate": order_date,
                    "ShipDate": order_date,
                }
            ],
        )
        category = predict_missing_category(spark, data_dir).first()
        lead_time = predict_lead_time(spark, data_dir).first()
        return (
            category.predicted_category,
            category.confidence,
            lead_time.predicted_days,
        )

    assert get_predictions(5, "2024-01-01") == (None, None, None)
    assert get_predictions(6, "2023-12-31") == ("X", 1.0, 0.0)


def test_demand_forecast(spark, data_dir, sample_dir):
    demand = query_reference(
        data_dir,
        "SELECT ProductCategoryName, date_trunc('month', OrderDate)::DATE, sum(OrderQty)"
        " FROM product_lines WHERE year IS NOT NULL AND OrderQty > 0 GROUP BY ALL",
    )
    monthly_units = {row[:2]: row[2] for row in demand}
    train_totals = Counter()
    for category, month, units in demand:
        if month < date(2024, 7, 1):
            train_totals[category] += units
    first_month = min(month for _, month in monthly_units)
    num_train_months = (2024 - first_month.year) * 12 + 7 - first_month.month
    expected = [
        (
            category,
            month,
            monthly_units.get((category, month), 0),
            total / num_train_months,
        )
        for category, total in train_totals.items()
        for month in (date(2024, month_number, 1) for month_number in range(7, 13))
    ]
    result = forecast_category_demand(spark, data_dir)
    assert_same_rows(result.drop("forecast_units"), expected)
    actual, baseline, forecast = np.array([row[2:] for row in collect_tuples(result)]).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if data_dir == sample_dir:
        assert np.abs(actual - forecast).sum() <= 0.8 * np.abs(actual - baseline).sum()


def test_forecast_fits_trend_and_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def true_units(month_index):
        return int(
            (1000 + 20 * month_index) * (1.5 if month_index % 12 in (5, 6, 7) else 1)
        )

    history = [
        ("Bikes", date(2021 + i // 12, i % 12 + 1, 1), true_units(i)) for i in range(42)
    ]
    history[33] = ("Bikes", date(2023, 10, 1), 50_000)
    future = [("Bikes", date(2024, 8, 1), 10**9), ("New", date(2024, 9, 1), 5)]
    demand = make_df(
        spark,
        "ProductCategoryName string, order_month date, units long",
        history + future,
    )
    forecast = (
        forecast_demand(demand, date(2024, 7, 1), 6).orderBy("order_month").collect()
    )
    assert [row.forecast_units for row in forecast] == pytest.approx(
        list(map(true_units, range(42, 48))), rel=0.03
    )
