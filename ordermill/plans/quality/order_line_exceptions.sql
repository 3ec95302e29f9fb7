SELECT SalesOrderDetailID, problem, count(*) AS row_count, sum(line_revenue) AS revenue
FROM (
    SELECT SalesOrderDetailID, line_revenue, unnest([
        CASE WHEN ShipDate::DATE < OrderDate::DATE THEN 'shipped_before_order' END,
        CASE WHEN TotalLineExtendedPrice IS NULL THEN 'unpriced' END,
        CASE WHEN OrderQty = 0 THEN 'zero_quantity' END,
        CASE WHEN UnitPriceDiscount > UnitPrice THEN 'discount_over_price' END,
        CASE WHEN OrderQty > 0 AND UnitPrice - UnitPriceDiscount < StandardCost THEN 'below_cost' END
    ]) AS problem
    FROM product_lines
)
WHERE problem IS NOT NULL
GROUP BY ALL
