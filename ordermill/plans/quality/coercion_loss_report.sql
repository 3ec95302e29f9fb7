WITH
    cells AS (
        SELECT 'products' AS table_name, column_name, written FROM products
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (MakeFlag, StandardCost, ListPrice, Weight))
        UNION ALL
        SELECT 'sales_order_header', column_name, written FROM sales_order_header
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (ShipDate, OnlineOrderFlag, Freight))
        UNION ALL
        SELECT 'sales_order_detail', column_name, written FROM sales_order_detail
        UNPIVOT INCLUDE NULLS (written FOR column_name IN (UnitPrice, UnitPriceDiscount))
    ),
    judged AS (
        SELECT
            table_name,
            column_name,
            CASE WHEN written NOT IN (FROM missing_tokens) THEN written END AS raw_value,
            if(column_name LIKE '%Flag', 'made_true', 'nulled') AS effect,
            CASE column_name
                WHEN 'ShipDate' THEN moment IS NULL
                WHEN 'Weight' THEN measure IS NULL
                ELSE money IS NULL
            END AS is_unreadable,
            count(*) OVER (PARTITION BY column_name) AS table_rows
        FROM cells LEFT JOIN number_readings USING (written) LEFT JOIN date_readings USING (written)
    )
SELECT
    table_name, column_name, raw_value, effect,
    count(*) AS row_count,
    count(*) / max(table_rows) AS row_share
FROM judged
WHERE if(effect = 'nulled', raw_value IS NOT NULL AND is_unreadable, raw_value IS NULL)
GROUP BY ALL
