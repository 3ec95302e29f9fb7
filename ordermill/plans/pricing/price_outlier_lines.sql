SELECT *, if(UnitPrice > median_price, 'high', 'low') AS direction
FROM (
    SELECT
        SalesOrderDetailID,
        ProductID,
        UnitPrice,
        quantile_disc(UnitPrice, 0.5) OVER (PARTITION BY ProductID) AS median_price,
        count(*) OVER (PARTITION BY ProductID) AS priced_lines
    FROM store_order_detail
    WHERE UnitPrice > 0
)
WHERE priced_lines >= 5 AND (UnitPrice > 3 * median_price OR 3 * UnitPrice < median_price)
