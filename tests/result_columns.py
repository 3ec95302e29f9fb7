"""Expected output schema of each job. Downstream consumers rely on the column names, order and types."""

import re

_RESULT_SCHEMAS_TEXT = """
export_orders_csv: order_year int, row_count bigint, revenue decimal(38,4), null_lead_times bigint,
    account_count bigint, note_chars bigint
full_refresh: output_name string, row_count bigint, control_total double
raw_ingest: table_name string, column_name string, row_count bigint, null_count bigint, distinct_count bigint,
    char_count bigint
reports_from_warehouse: report string, year int, label string, revenue decimal(38,4), average_lead_time double
store_products: ProductID bigint, ProductName string, MakeFlag boolean, Color string, SafetyStockLevel bigint,
    ReorderPoint bigint, StandardCost decimal(19,4), ListPrice decimal(19,4), Weight double,
    ProductCategoryName string, ProductSubCategoryName string, Description string, ModifiedDate timestamp_ntz
store_order_header: SalesOrderID bigint, OrderDate timestamp_ntz, ShipDate timestamp_ntz, OnlineOrderFlag boolean,
    AccountNumber string, CustomerID bigint, SalesPersonID bigint, Freight decimal(19,4), OrderNote string,
    ModifiedDate timestamp_ntz
store_order_detail: SalesOrderDetailID bigint, SalesOrderID bigint, OrderQty bigint, ProductID bigint,
    UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4), ModifiedDate timestamp_ntz
publish_product: ProductID bigint, ProductName string, MakeFlag boolean, Color string, SafetyStockLevel bigint,
    ReorderPoint bigint, StandardCost decimal(19,4), ListPrice decimal(19,4), Weight double,
    ProductCategoryName string, ProductSubCategoryName string, Description string, ModifiedDate timestamp_ntz
publish_orders: SalesOrderDetailID bigint, SalesOrderID bigint, OrderQty bigint, ProductID bigint,
    UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4), ModifiedDate timestamp_ntz, OrderDate timestamp_ntz,
    ShipDate timestamp_ntz, OnlineOrderFlag boolean, AccountNumber string, CustomerID bigint, SalesPersonID bigint,
    TotalOrderFreight decimal(19,4), OrderNote string, ModifiedDate_header timestamp_ntz,
    LeadTimeInBusinessDays bigint, TotalLineExtendedPrice decimal(38,4)
publish_orders_deduplicated: SalesOrderDetailID bigint, SalesOrderID bigint, OrderQty bigint, ProductID bigint,
    UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4), ModifiedDate timestamp_ntz, OrderDate timestamp_ntz,
    ShipDate timestamp_ntz, OnlineOrderFlag boolean, AccountNumber string, CustomerID bigint, SalesPersonID bigint,
    TotalOrderFreight decimal(19,4), OrderNote string, ModifiedDate_header timestamp_ntz,
    LeadTimeInBusinessDays bigint, TotalLineExtendedPrice decimal(38,4)
table_write_modes: step int, write_mode string, outcome string, row_count bigint, units bigint,
    price_total decimal(38,4)
csv_scan: FileID bigint, ProductID string, ProductName string, MakeFlag string, Color string, SafetyStockLevel string,
    ReorderPoint string, StandardCost string, ListPrice string, Weight string, ProductCategoryName string,
    ProductSubCategoryName string, Description string
infer_csv_types: FileID bigint, column_no int, column_name string, inferred_type string, value_count bigint,
    missing_count bigint
csv_schema_check: FileID bigint, FileName string, status string, missing_columns string, extra_columns string,
    record_count bigint, short_records bigint, long_records bigint
parse_free_form_dates: FileID bigint, record_no bigint, raw_value string, OrderDate timestamp_ntz, reading string
quarantine_bad_records: FileID bigint, record_no bigint, column_name string, reason string, raw_value string
append_delivered_lines: SalesOrderDetailID bigint, SalesOrderID bigint, OrderQty bigint, ProductID bigint,
    UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4), FileID bigint
store_extra_columns: FileName string, column_name string, stored_type string, value_count bigint, null_count bigint,
    distinct_count bigint, number_total double
consolidate_branch_sales: SalesOrderDetailID bigint, SalesOrderID bigint, FileID bigint, ProductID bigint,
    Color string, ProductCategoryName string, CustomerID bigint, OrderDate timestamp_ntz, OrderQty bigint,
    LeadTimeInBusinessDays bigint, TotalLineExtendedPrice decimal(38,4)
coercion_loss_report: table_name string, column_name string, raw_value string, effect string, row_count bigint,
    row_share double
category_fill_audit: ProductSubCategoryName string, ProductCategoryName string, origin string, product_rows bigint,
    line_count bigint, revenue decimal(38,4)
month_only_date_impact: ProductCategoryName string, full_date_lines bigint, month_only_lines bigint,
    average_all double, average_full_date double, average_month_only double
primary_key_check: table_name string, key_value bigint, row_count bigint, version_count bigint
foreign_key_check: problem string, key_value bigint, row_count bigint, revenue decimal(38,4)
approx_hot_keys: column_name string, key_value bigint, row_estimate bigint, total_rows bigint
label_variants: column_name string, label string, product_rows bigint, line_count bigint, revenue decimal(38,4),
    usual_label string
revenue_reconciliation: stage string, line_count bigint, unpriced_lines bigint, revenue decimal(38,4)
order_line_exceptions: SalesOrderDetailID bigint, problem string, row_count bigint, revenue decimal(38,4)
product_history: ProductID bigint, version_no int, Color string, ProductCategoryName string,
    StandardCost decimal(19,4), ListPrice decimal(19,4), valid_from timestamp_ntz, valid_to timestamp_ntz
color_revenue_as_ordered: year int, Color string, line_count bigint, revenue decimal(38,4), is_top boolean
publish_orders_diff: SalesOrderDetailID bigint, change_type string, rows_before bigint, rows_after bigint,
    revenue_before decimal(38,4), revenue_after decimal(38,4)
restate_color_revenue: year int, Color string, revenue_before decimal(38,4), revenue_after decimal(38,4),
    revenue_change decimal(38,4), top_before boolean, top_after boolean
upsert_publish_product: ProductID bigint, ProductName string, MakeFlag boolean, Color string, SafetyStockLevel bigint,
    ReorderPoint bigint, StandardCost decimal(19,4), ListPrice decimal(19,4), Weight double,
    ProductCategoryName string, ProductSubCategoryName string, Description string, ModifiedDate timestamp_ntz,
    ChangeID bigint
merge_publish_orders: SalesOrderDetailID bigint, SalesOrderID bigint, OrderQty bigint, ProductID bigint,
    UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4), ModifiedDate timestamp_ntz, OrderDate timestamp_ntz,
    ShipDate timestamp_ntz, OnlineOrderFlag boolean, AccountNumber string, CustomerID bigint, SalesPersonID bigint,
    TotalOrderFreight decimal(19,4), OrderNote string, ModifiedDate_header timestamp_ntz,
    LeadTimeInBusinessDays bigint, TotalLineExtendedPrice decimal(38,4)
incremental_refresh: output_name string, row_count bigint, control_total double
reload_order_year: order_month date, line_count bigint, order_count bigint, revenue decimal(38,4)
month_end_close: close_month date, order_month date, line_count bigint, revenue decimal(38,4),
    restatement decimal(38,4)
revenue_rollup: depth int, year int, ProductCategoryName string, ProductSubCategoryName string, line_count bigint,
    order_count bigint, units bigint, revenue decimal(38,4), average_lead_time double
top_products_by_category: year int, ProductCategoryName string, revenue_rank int, ProductID bigint, units bigint,
    revenue decimal(38,4), category_share double
daily_revenue_trend: ProductCategoryName string, order_day date, revenue decimal(38,4), revenue_28d decimal(38,4),
    revenue_ytd decimal(38,4)
approx_line_revenue_quantiles: year int, ProductCategoryName string, line_count bigint, p50 decimal(38,4),
    p90 decimal(38,4), p99 decimal(38,4)
revenue_by_year_color: year int, Color string, revenue decimal(38,4), line_count bigint, unpriced_lines bigint
top_color_by_year: year int, Color string, revenue decimal(38,4)
color_share_by_year: year int, Color string, revenue decimal(38,4), revenue_rank int, revenue_share double,
    gap_to_top decimal(38,4), previous_revenue decimal(38,4), growth double
approx_customers_by_year_color: year int, Color string, line_count bigint, customer_estimate bigint,
    order_estimate bigint
order_totals: SalesOrderID bigint, CustomerID bigint, OrderDate timestamp_ntz, LeadTimeInBusinessDays bigint,
    line_count bigint, unpriced_lines bigint, product_count bigint, units bigint, revenue decimal(38,4),
    freight decimal(19,4), order_total decimal(38,4)
freight_allocation: SalesOrderDetailID bigint, SalesOrderID bigint, ProductID bigint, TotalOrderFreight decimal(19,4),
    allocated_freight decimal(19,4)
salesperson_ranking: year int, SalesPersonID bigint, order_count bigint, customer_count bigint, revenue decimal(38,4),
    discount_value decimal(38,4), discount_rate double, revenue_rank int
price_waterfall: year int, ProductCategoryName string, OnlineOrderFlag boolean, complete_lines bigint,
    skipped_lines bigint, list_value decimal(38,4), price_gap decimal(38,4), discount_value decimal(38,4),
    revenue decimal(38,4), cost decimal(38,4), margin decimal(38,4), margin_rate double
price_volume_bridge: year int, ProductCategoryName string, previous_revenue decimal(38,4), revenue decimal(38,4),
    volume_effect double, price_effect double, new_effect decimal(38,4), lost_effect decimal(38,4)
price_outlier_lines: SalesOrderDetailID bigint, ProductID bigint, UnitPrice decimal(19,4), median_price decimal(19,4),
    priced_lines bigint, direction string
price_elasticity: ProductCategoryName string, OnlineOrderFlag boolean, line_count bigint, elasticity double,
    intercept double, r_squared double
lead_time_by_category: ProductCategoryName string, average_lead_time double
lead_time_percentiles: ProductCategoryName string, OnlineOrderFlag boolean, line_count bigint, measured_lines bigint,
    min_days bigint, p50_days bigint, p90_days bigint, p99_days bigint, max_days bigint
estimate_order_days: SalesOrderID bigint, order_month date, LeadTimeInBusinessDays bigint, estimated_day date,
    estimated_lead_time bigint
predict_lead_time: SalesOrderID bigint, split string, LeadTimeInBusinessDays bigint, predicted_days double
on_time_shipping: order_month date, OnlineOrderFlag boolean, order_count bigint, unshipped bigint,
    unmeasurable bigint, on_time bigint, late bigint, on_time_rate double
open_order_backlog: calendar_day date, placed_orders bigint, shipped_orders bigint, open_orders bigint,
    open_revenue decimal(38,4)
fill_category_by_rule_table: ProductID bigint, ProductSubCategoryName string, ProductCategoryName string,
    RuleID bigint
predict_missing_category: ProductID bigint, split string, ProductCategoryName string, predicted_category string,
    confidence double
product_abc_classes: ProductID bigint, revenue decimal(38,4), revenue_rank bigint, cumulative_share double,
    abc_class string
reorder_point_review: ProductID bigint, ReorderPoint bigint, SafetyStockLevel bigint, units bigint, peak_units bigint,
    last_order_day date, status string
forecast_category_demand: ProductCategoryName string, order_month date, actual_units bigint, baseline_units double,
    forecast_units double
link_customer_accounts: CustomerID bigint, group_id bigint, group_size bigint, group_accounts bigint
match_returns_to_sales: SalesOrderDetailID bigint, CustomerID bigint, ProductID bigint, OrderQty bigint,
    sale_line_id bigint, sale_net_price decimal(38,4), business_days bigint
customer_value: CustomerID bigint, recency_days int, order_count bigint, revenue decimal(38,4), recency_score int,
    frequency_score int, revenue_score int
customer_segments: CustomerID bigint, recency_z double, frequency_z double, revenue_z double, segment int
predict_repeat_purchase: CustomerID bigint, order_count bigint, bought_again boolean, repeat_probability double
customer_cohort_retention: cohort_month date, months_since int, cohort_size bigint, active_customers bigint,
    retention double, revenue decimal(38,4)
products_bought_together: product_a bigint, product_b bigint, pair_orders bigint, orders_a bigint, orders_b bigint,
    confidence_a_to_b double, confidence_b_to_a double, lift double
frequent_product_sets: product_ids string, set_size int, order_count bigint, support double
product_copurchase_rank: ProductID bigint, neighbor_count bigint, total_weight bigint, score double
recommend_products: CustomerID bigint, recommendation_rank int, ProductID bigint, score double
stream_ingest_deliveries: FileID bigint, FileName string, status string, loaded_records bigint,
    quarantined_records bigint, control_total decimal(38,4)
stream_sliding_revenue: window_start timestamp_ntz, Color string, window_end timestamp_ntz, line_count bigint,
    revenue decimal(38,4)
stream_late_changes: change_day date, change_count bigint, late_count bigint, redelivered_count bigint,
    max_delay_seconds bigint
stream_publish_orders: SalesOrderDetailID bigint, SalesOrderID bigint, OrderQty bigint, ProductID bigint,
    UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4), ModifiedDate timestamp_ntz, OrderDate timestamp_ntz,
    ShipDate timestamp_ntz, OnlineOrderFlag boolean, AccountNumber string, CustomerID bigint, SalesPersonID bigint,
    TotalOrderFreight decimal(19,4), OrderNote string, ModifiedDate_header timestamp_ntz,
    LeadTimeInBusinessDays bigint, TotalLineExtendedPrice decimal(38,4)
stream_order_status: SalesOrderID bigint, ChangeID bigint, change_count bigint, status string,
    OrderDate timestamp_ntz, ShipDate timestamp_ntz, LeadTimeInBusinessDays bigint
stream_top_color_by_year: year int, Color string, revenue decimal(38,4)
stream_lead_time_by_category: ProductCategoryName string, measured_lines bigint, average_lead_time double
"""

RESULT_COLUMNS = {
    job: re.findall(r"(\w+) (\w+(?:\([0-9,]+\))?)", columns)
    for job, columns in re.findall(
        r"^(\w+): (.*(?:\n .*)*)", _RESULT_SCHEMAS_TEXT, re.MULTILINE
    )
}
