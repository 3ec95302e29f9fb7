SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM (
    SELECT 'products' AS table_name, ProductID AS key_value, copies
    FROM (SELECT *, count(*) AS copies FROM products GROUP BY ALL)
    UNION ALL
    SELECT 'sales_order_header', SalesOrderID, copies
    FROM (SELECT *, count(*) AS copies FROM sales_order_header GROUP BY ALL)
    UNION ALL
    SELECT 'sales_order_detail', SalesOrderDetailID, copies
    FROM (SELECT *, count(*) AS copies FROM sales_order_detail GROUP BY ALL)
)
GROUP BY ALL
HAVING row_count > 1
