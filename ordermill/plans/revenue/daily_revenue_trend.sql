WITH
    daily AS (
        SELECT ProductCategoryName, OrderDate::DATE AS sold_on, sum(line_revenue) AS amount
        FROM product_lines
        WHERE OrderDate IS NOT NULL
        GROUP BY ALL
    ),
    calendar AS (
        SELECT unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS day FROM daily
    ),
    series AS (
        SELECT ProductCategoryName, unnest((SELECT list(day) FROM calendar)) AS order_day
        FROM (SELECT DISTINCT ProductCategoryName FROM daily)
    )
SELECT
    series.ProductCategoryName,
    order_day,
    coalesce(sum(amount) FILTER (sold_on = order_day), 0) AS revenue,
    coalesce(sum(amount) FILTER (sold_on > order_day - 28), 0) AS revenue_28d,
    coalesce(sum(amount) FILTER (year(sold_on) = year(order_day)), 0) AS revenue_ytd
FROM series
LEFT JOIN daily
    ON daily.ProductCategoryName IS NOT DISTINCT FROM series.ProductCategoryName
    AND sold_on BETWEEN order_day - 366 AND order_day
GROUP BY ALL
