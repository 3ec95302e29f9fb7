WITH lines AS (FROM typed_lines WHERE ChangeID IS NULL)
SELECT
    'line_without_header' AS problem,
    SalesOrderID AS key_value,
    count(*) AS row_count,
    coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
FROM lines ANTI JOIN sales_order_header USING (SalesOrderID) GROUP BY ALL
UNION ALL
SELECT 'line_without_product', ProductID, count(*), coalesce(sum(TotalLineExtendedPrice), 0)
FROM lines ANTI JOIN products USING (ProductID) GROUP BY ALL
UNION ALL
SELECT 'header_without_lines', SalesOrderID, count(*), NULL
FROM sales_order_header ANTI JOIN lines USING (SalesOrderID) GROUP BY ALL
UNION ALL
SELECT 'product_without_lines', ProductID, count(*), NULL
FROM products ANTI JOIN lines USING (ProductID) GROUP BY ALL
