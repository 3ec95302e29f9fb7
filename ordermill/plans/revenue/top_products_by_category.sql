SELECT
    year,
    ProductCategoryName,
    (row_number() OVER (same_group ORDER BY revenue DESC, ProductID))::INTEGER AS revenue_rank,
    ProductID,
    units,
    revenue,
    revenue / nullif(sum(revenue) OVER same_group, 0) AS category_share
FROM (
    SELECT year, ProductCategoryName, ProductID, sum(OrderQty)::BIGINT AS units, sum(line_revenue) AS revenue
    FROM product_lines
    WHERE year IS NOT NULL
    GROUP BY ALL
)
WINDOW same_group AS (PARTITION BY year, ProductCategoryName)
QUALIFY revenue_rank <= 10
