SELECT
    date_trunc('month', OrderDate)::DATE AS order_month,
    count(*) AS line_count,
    count(DISTINCT SalesOrderID) AS order_count,
    coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
FROM (
    FROM publish_orders WHERE year(OrderDate) IS DISTINCT FROM 2024
    UNION ALL
    FROM merge_publish_orders WHERE year(OrderDate) = 2024
)
GROUP BY ALL
