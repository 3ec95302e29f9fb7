"""Registry of all jobs by name, for the CLI and for schedulers."""

from ordermill.plans.baskets.affinity import (
    frequent_product_sets,
    product_copurchase_rank,
    products_bought_together,
)
from ordermill.plans.baskets.recommendations import recommend_products
from ordermill.plans.changes.closing import month_end_close
from ordermill.plans.changes.history import color_revenue_as_ordered, product_history
from ordermill.plans.changes.impact import publish_orders_diff, restate_color_revenue
from ordermill.plans.changes.merge import (
    incremental_refresh,
    merge_publish_orders,
    reload_order_year,
    upsert_publish_product,
)
from ordermill.plans.customers.accounts import link_customer_accounts
from ordermill.plans.customers.repeat import predict_repeat_purchase
from ordermill.plans.customers.returns import match_returns_to_sales
from ordermill.plans.customers.value import (
    customer_cohort_retention,
    customer_segments,
    customer_value,
)
from ordermill.plans.deliveries.consolidation import consolidate_branch_sales
from ordermill.plans.deliveries.extra_columns import store_extra_columns
from ordermill.plans.deliveries.inspection import (
    csv_scan,
    csv_schema_check,
    infer_csv_types,
    parse_free_form_dates,
)
from ordermill.plans.deliveries.loading import (
    append_delivered_lines,
    quarantine_bad_records,
)
from ordermill.plans.fulfilment.lead_times import (
    lead_time_by_category,
    lead_time_percentiles,
)
from ordermill.plans.fulfilment.order_days import estimate_order_days
from ordermill.plans.fulfilment.prediction import predict_lead_time
from ordermill.plans.fulfilment.shipping import on_time_shipping, open_order_backlog
from ordermill.plans.pricing.margins import price_volume_bridge, price_waterfall
from ordermill.plans.pricing.prices import price_elasticity, price_outlier_lines
from ordermill.plans.products.categories import (
    fill_category_by_rule_table,
    predict_missing_category,
)
from ordermill.plans.products.demand import product_abc_classes, reorder_point_review
from ordermill.plans.products.forecast import forecast_category_demand
from ordermill.plans.quality.cleaning import (
    category_fill_audit,
    coercion_loss_report,
    month_only_date_impact,
)
from ordermill.plans.quality.keys import (
    approx_hot_keys,
    foreign_key_check,
    primary_key_check,
)
from ordermill.plans.quality.labels import label_variants
from ordermill.plans.quality.lines import order_line_exceptions, revenue_reconciliation
from ordermill.plans.refresh.export import export_orders_csv
from ordermill.plans.refresh.full import full_refresh, reports_from_warehouse
from ordermill.plans.refresh.ingest import raw_ingest
from ordermill.plans.refresh.tables import (
    publish_orders,
    publish_orders_deduplicated,
    publish_product,
    store_order_detail,
    store_order_header,
    store_products,
)
from ordermill.plans.refresh.write_modes import table_write_modes
from ordermill.plans.revenue.categories import (
    approx_line_revenue_quantiles,
    daily_revenue_trend,
    revenue_rollup,
    top_products_by_category,
)
from ordermill.plans.revenue.colors import (
    approx_customers_by_year_color,
    color_share_by_year,
    revenue_by_year_color,
    top_color_by_year,
)
from ordermill.plans.revenue.orders import (
    freight_allocation,
    order_totals,
    salesperson_ranking,
)
from ordermill.streaming.deliveries import stream_ingest_deliveries
from ordermill.streaming.monitors import stream_late_changes, stream_sliding_revenue
from ordermill.streaming.orders import stream_order_status, stream_publish_orders
from ordermill.streaming.reports import (
    stream_lead_time_by_category,
    stream_top_color_by_year,
)

_ALL_JOBS = (
    export_orders_csv,
    full_refresh,
    raw_ingest,
    reports_from_warehouse,
    store_products,
    store_order_header,
    store_order_detail,
    publish_product,
    publish_orders,
    publish_orders_deduplicated,
    table_write_modes,
    csv_scan,
    infer_csv_types,
    csv_schema_check,
    parse_free_form_dates,
    quarantine_bad_records,
    append_delivered_lines,
    store_extra_columns,
    consolidate_branch_sales,
    coercion_loss_report,
    category_fill_audit,
    month_only_date_impact,
    primary_key_check,
    foreign_key_check,
    approx_hot_keys,
    label_variants,
    revenue_reconciliation,
    order_line_exceptions,
    product_history,
    color_revenue_as_ordered,
    publish_orders_diff,
    restate_color_revenue,
    upsert_publish_product,
    merge_publish_orders,
    incremental_refresh,
    reload_order_year,
    month_end_close,
    revenue_rollup,
    top_products_by_category,
    daily_revenue_trend,
    approx_line_revenue_quantiles,
    revenue_by_year_color,
    top_color_by_year,
    color_share_by_year,
    approx_customers_by_year_color,
    order_totals,
    freight_allocation,
    salesperson_ranking,
    price_waterfall,
    price_volume_bridge,
    price_outlier_lines,
    price_elasticity,
    lead_time_by_category,
    lead_time_percentiles,
    estimate_order_days,
    predict_lead_time,
    on_time_shipping,
    open_order_backlog,
    fill_category_by_rule_table,
    predict_missing_category,
    product_abc_classes,
    reorder_point_review,
    forecast_category_demand,
    link_customer_accounts,
    match_returns_to_sales,
    customer_value,
    customer_segments,
    predict_repeat_purchase,
    customer_cohort_retention,
    products_bought_together,
    frequent_product_sets,
    product_copurchase_rank,
    recommend_products,
    stream_ingest_deliveries,
    stream_sliding_revenue,
    stream_late_changes,
    stream_publish_orders,
    stream_order_status,
    stream_top_color_by_year,
    stream_lead_time_by_category,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
