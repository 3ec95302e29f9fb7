-- The distinct products that each order buys.
SELECT DISTINCT SalesOrderID AS basket, ProductID AS item
FROM sales_order_detail
WHERE OrderQty > 0
