-- The order lines (null ChangeID) and their change feed, typed and valued. is_current marks each
-- key's current row in the main table, and its deciding change in the feed.
SELECT
    SalesOrderDetailID,
    SalesOrderID,
    OrderQty,
    ProductID,
    price.money AS UnitPrice,
    discount.money AS UnitPriceDiscount,
    ModifiedDate,
    OrderQty * (price.money - discount.money)::DECIMAL(38, 4) AS TotalLineExtendedPrice,
    ChangeID,
    IsDeleted,
    row_number() OVER (
        PARTITION BY SalesOrderDetailID, ChangeID IS NULL
        ORDER BY ChangeID DESC, ModifiedDate DESC, SalesOrderID DESC, OrderQty DESC, ProductID DESC,
            raw.UnitPrice DESC, raw.UnitPriceDiscount DESC
    ) = 1 AS is_current
FROM (FROM sales_order_detail UNION ALL BY NAME FROM order_detail_changes) AS raw
LEFT JOIN number_readings AS price ON price.written = raw.UnitPrice
LEFT JOIN number_readings AS discount ON discount.written = raw.UnitPriceDiscount
