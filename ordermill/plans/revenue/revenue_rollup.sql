SELECT
    (3 - grouping(year) - grouping(ProductCategoryName) - grouping(ProductSubCategoryName))::INTEGER
        AS depth,
    year,
    ProductCategoryName,
    ProductSubCategoryName,
    count(*) AS line_count,
    count(DISTINCT SalesOrderID) AS order_count,
    sum(OrderQty)::BIGINT AS units,
    sum(line_revenue) AS revenue,
    avg(LeadTimeInBusinessDays) AS average_lead_time
FROM product_lines
GROUP BY ROLLUP (year, ProductCategoryName, ProductSubCategoryName)
HAVING count(*) > 0
