SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM (
    SELECT
        CustomerID,
        (max(max(OrderDate::DATE)) OVER () - max(OrderDate::DATE))::INTEGER AS recency_days,
        count(DISTINCT SalesOrderID) AS order_count,
        coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
    FROM publish_orders_deduplicated
    WHERE OrderDate IS NOT NULL
    GROUP BY CustomerID
)
