SELECT
    year,
    Color,
    sum(line_revenue) AS revenue,
    count(*) AS line_count,
    count(*) FILTER (TotalLineExtendedPrice IS NULL) AS unpriced_lines
FROM product_lines
GROUP BY ALL
