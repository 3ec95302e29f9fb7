SELECT
    *,
    discount_value / nullif(revenue + discount_value, 0) AS discount_rate,
    (rank() OVER (PARTITION BY year ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM (
    SELECT
        year(OrderDate)::INTEGER AS year,
        SalesPersonID,
        count(DISTINCT SalesOrderID) AS order_count,
        count(DISTINCT CustomerID) AS customer_count,
        coalesce(sum(TotalLineExtendedPrice), 0) AS revenue,
        coalesce(sum(OrderQty * UnitPriceDiscount) FILTER (TotalLineExtendedPrice IS NOT NULL), 0)
            AS discount_value
    FROM publish_orders_deduplicated
    WHERE OrderDate IS NOT NULL AND SalesPersonID IS NOT NULL
    GROUP BY ALL
)
