WITH
    yearly AS (
        SELECT year, ProductCategoryName, ProductID, sum(OrderQty) AS q, sum(TotalLineExtendedPrice) AS r
        FROM product_lines
        WHERE year IS NOT NULL AND OrderQty > 0 AND TotalLineExtendedPrice IS NOT NULL
        GROUP BY ALL
    ),
    paired AS (
        SELECT
            coalesce(later.year, earlier.year + 1) AS year,
            coalesce(later.ProductCategoryName, earlier.ProductCategoryName) AS ProductCategoryName,
            earlier.q AS q0, earlier.r AS r0, later.q AS q1, later.r AS r1
        FROM yearly AS later
        FULL JOIN yearly AS earlier
            ON later.year = earlier.year + 1
            AND later.ProductID = earlier.ProductID
            AND later.ProductCategoryName IS NOT DISTINCT FROM earlier.ProductCategoryName
    )
SELECT
    year,
    ProductCategoryName,
    coalesce(sum(r0), 0) AS previous_revenue,
    coalesce(sum(r1), 0) AS revenue,
    coalesce(sum((q1 - q0) * r0 / q0), 0) AS volume_effect,
    coalesce(sum(r1 - q1 * r0 / q0), 0) AS price_effect,
    coalesce(sum(r1) FILTER (q0 IS NULL), 0) AS new_effect,
    coalesce(sum(-r0) FILTER (q1 IS NULL), 0) AS lost_effect
FROM paired
WHERE year IN (SELECT year FROM yearly) AND year - 1 IN (SELECT year FROM yearly)
GROUP BY ALL
