WITH sides AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY is_new, year ORDER BY revenue DESC, Color NULLS LAST) = 1 AS is_top
    FROM (
        SELECT false AS is_new, year, Color, revenue FROM revenue_by_year_color
        UNION ALL
        SELECT true, year(OrderDate)::INTEGER, Color, coalesce(sum(TotalLineExtendedPrice), 0)
        FROM merge_publish_orders LEFT JOIN upsert_publish_product USING (ProductID)
        GROUP BY ALL
    )
    WHERE year IS NOT NULL
)
SELECT
    year,
    Color,
    sum(if(is_new, 0, revenue)) AS revenue_before,
    sum(if(is_new, revenue, 0)) AS revenue_after,
    sum(if(is_new, revenue, -revenue)) AS revenue_change,
    bool_or(is_top AND NOT is_new) AS top_before,
    bool_or(is_top AND is_new) AS top_after
FROM sides
GROUP BY ALL
