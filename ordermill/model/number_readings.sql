-- Every text in a numeric column that is a number, with its value.
SELECT
    written,
    TRY_CAST(trim(written, ' ') AS DOUBLE) AS approximate,
    CASE WHEN abs(approximate) < 1e-5 THEN 0 ELSE TRY_CAST(trim(written, ' ') AS DECIMAL(19, 4)) END AS money,
    CASE WHEN isfinite(approximate) THEN approximate END AS measure,
    CASE WHEN approximate = floor(approximate) THEN TRY_CAST(trim(written, ' ') AS BIGINT) END AS whole
FROM (
    SELECT unnest([StandardCost, ListPrice, Weight]) AS written FROM products
    UNION SELECT unnest([StandardCost, ListPrice, Weight]) FROM product_changes
    UNION SELECT unnest([SalesPersonID, Freight]) FROM sales_order_header
    UNION SELECT unnest([SalesPersonID, Freight]) FROM order_header_changes
    UNION SELECT unnest([UnitPrice, UnitPriceDiscount]) FROM sales_order_detail
    UNION SELECT unnest([UnitPrice, UnitPriceDiscount]) FROM order_detail_changes
)
WHERE regexp_full_match(written, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
