SELECT year, Color, revenue
FROM revenue_by_year_color
WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year ORDER BY revenue DESC, Color NULLS LAST) = 1
