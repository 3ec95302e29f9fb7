WITH demand AS (
    SELECT ProductID, sum(OrderQty) AS sold, max(recent) AS peak, max(OrderDate)::DATE AS last_order_day
    FROM (
        SELECT *, sum(OrderQty) OVER (
            PARTITION BY ProductID ORDER BY OrderDate::DATE RANGE INTERVAL 27 DAY PRECEDING
        ) AS recent
        FROM publish_orders_deduplicated
        WHERE OrderDate IS NOT NULL AND OrderQty > 0
    )
    GROUP BY ALL
)
SELECT
    ProductID,
    ReorderPoint,
    SafetyStockLevel,
    coalesce(sold, 0)::BIGINT AS units,
    coalesce(peak, 0)::BIGINT AS peak_units,
    last_order_day,
    CASE
        WHEN sold IS NULL THEN 'unsold'
        WHEN peak > SafetyStockLevel THEN 'over_safety_stock'
        WHEN peak > ReorderPoint THEN 'over_reorder_point'
        ELSE 'covered'
    END AS status
FROM store_products
LEFT JOIN demand USING (ProductID)
