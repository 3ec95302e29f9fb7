WITH windowed AS (
    SELECT
        unnest([line.ModifiedDate::DATE - to_days(back) FOR back IN range(7)]) AS window_start,
        Color,
        OrderQty * (price.money - discount.money)::DECIMAL(38, 4) AS amount
    FROM (SELECT DISTINCT * FROM sales_order_detail WHERE ModifiedDate IS NOT NULL) AS line
    LEFT JOIN number_readings AS price ON price.written = UnitPrice
    LEFT JOIN number_readings AS discount ON discount.written = UnitPriceDiscount
    LEFT JOIN publish_product USING (ProductID)
)
SELECT
    window_start,
    Color,
    window_start + INTERVAL 7 DAY AS window_end,
    count(*) AS line_count,
    coalesce(sum(amount), 0) AS revenue
FROM windowed
GROUP BY ALL
