SELECT
    SalesOrderID,
    CustomerID,
    OrderDate,
    LeadTimeInBusinessDays,
    count(*) AS line_count,
    count(*) FILTER (TotalLineExtendedPrice IS NULL) AS unpriced_lines,
    count(DISTINCT ProductID) AS product_count,
    sum(OrderQty)::BIGINT AS units,
    coalesce(sum(TotalLineExtendedPrice), 0) AS revenue,
    TotalOrderFreight AS freight,
    coalesce(sum(TotalLineExtendedPrice), 0) + coalesce(max(TotalOrderFreight), 0) AS order_total
FROM publish_orders_deduplicated
GROUP BY ALL
