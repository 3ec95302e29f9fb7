WITH
    lines AS (
        SELECT *, date_trunc('month', min(OrderDate) OVER (PARTITION BY CustomerID))::DATE AS cohort_month
        FROM publish_orders_deduplicated
        WHERE OrderDate IS NOT NULL
    ),
    sizes AS (SELECT cohort_month, count(DISTINCT CustomerID) AS cohort_size FROM lines GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, OrderDate)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT CustomerID) AS active_customers,
    count(DISTINCT CustomerID) / max(cohort_size) AS retention,
    coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
FROM lines
JOIN sizes USING (cohort_month)
GROUP BY ALL
