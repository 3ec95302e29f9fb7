SELECT *, revenue - cost AS margin, (revenue - cost) / nullif(revenue, 0) AS margin_rate
FROM (
    SELECT
        year,
        ProductCategoryName,
        OnlineOrderFlag,
        count(*) FILTER (is_complete) AS complete_lines,
        count(*) FILTER (NOT is_complete) AS skipped_lines,
        sum(if(is_complete, OrderQty * ListPrice, 0)) AS list_value,
        sum(if(is_complete, OrderQty * (ListPrice - UnitPrice), 0)) AS price_gap,
        sum(if(is_complete, OrderQty * UnitPriceDiscount, 0)) AS discount_value,
        sum(if(is_complete, OrderQty * (UnitPrice - UnitPriceDiscount), 0)) AS revenue,
        sum(if(is_complete, OrderQty * StandardCost, 0)) AS cost
    FROM (
        SELECT *, ListPrice + StandardCost + UnitPrice + UnitPriceDiscount IS NOT NULL AS is_complete
        FROM product_lines
    )
    GROUP BY ALL
)
