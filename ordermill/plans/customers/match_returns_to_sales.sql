SELECT
    returned.SalesOrderDetailID,
    returned.CustomerID,
    returned.ProductID,
    returned.OrderQty,
    sale.SalesOrderDetailID AS sale_line_id,
    (sale.UnitPrice - sale.UnitPriceDiscount)::DECIMAL(38, 4) AS sale_net_price,
    len([
        day FOR day IN range(sale.OrderDate::DATE, returned.OrderDate::DATE, INTERVAL 1 DAY)
        IF isodow(day) < 6
    ]) AS business_days
FROM (FROM publish_orders_deduplicated WHERE OrderQty < 0) AS returned
LEFT JOIN (FROM publish_orders_deduplicated WHERE OrderQty > 0) AS sale
    ON sale.CustomerID = returned.CustomerID
    AND sale.ProductID = returned.ProductID
    AND sale.OrderDate < returned.OrderDate
QUALIFY row_number() OVER (
    PARTITION BY returned.SalesOrderDetailID ORDER BY sale.OrderDate DESC, sale.SalesOrderDetailID DESC
) = 1
