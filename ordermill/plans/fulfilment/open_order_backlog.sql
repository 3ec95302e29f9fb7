WITH
    placed AS (
        SELECT
            SalesOrderID,
            OrderDate::DATE AS placed_on,
            coalesce(ShipDate::DATE, 'infinity') AS shipped_on,
            sum(TotalLineExtendedPrice) AS revenue
        FROM publish_orders_deduplicated
        WHERE placed_on <= shipped_on
        GROUP BY ALL
    ),
    calendar AS (
        SELECT unnest(generate_series(min(placed_on), max(placed_on), INTERVAL 1 DAY))::DATE AS calendar_day
        FROM placed
    )
SELECT
    calendar_day,
    count(*) FILTER (placed_on = calendar_day) AS placed_orders,
    count(*) FILTER (shipped_on = calendar_day) AS shipped_orders,
    count(*) FILTER (shipped_on > calendar_day) AS open_orders,
    coalesce(sum(revenue) FILTER (shipped_on > calendar_day), 0) AS open_revenue
FROM calendar
LEFT JOIN placed ON calendar_day BETWEEN placed_on AND shipped_on
GROUP BY ALL
