SELECT *, row_number() OVER (PARTITION BY year ORDER BY revenue DESC, Color NULLS LAST) = 1 AS is_top
FROM (
    SELECT
        year(OrderDate)::INTEGER AS year,
        Color,
        count(*) AS line_count,
        coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
    FROM publish_orders AS line
    LEFT JOIN product_history AS version
        ON version.ProductID = line.ProductID
        AND coalesce(valid_from, '-infinity') <= OrderDate
        AND coalesce(valid_to, 'infinity') > OrderDate
    WHERE OrderDate IS NOT NULL
    GROUP BY ALL
)
