WITH estimates AS (
    SELECT
        SalesOrderID,
        date_trunc('month', OrderDate)::DATE AS order_month,
        LeadTimeInBusinessDays,
        ShipDate::DATE AS ship_day,
        last_value(CASE WHEN NOT is_month_only THEN OrderDate::DATE END IGNORE NULLS)
            OVER (PARTITION BY order_month ORDER BY SalesOrderID) AS neighbor_day,
        CASE
            WHEN neighbor_day IS NULL OR ship_day < order_month THEN order_month
            WHEN ship_day < neighbor_day THEN ship_day
            ELSE neighbor_day
        END AS estimated_day
    FROM timed_headers
    WHERE ChangeID IS NULL AND is_current AND OrderDate IS NOT NULL
    QUALIFY is_month_only
)
SELECT
    * EXCLUDE (ship_day, neighbor_day),
    len([day FOR day IN range(estimated_day, ship_day, INTERVAL 1 DAY) IF isodow(day) < 6])
    - len([day FOR day IN range(estimated_day, ship_day, -INTERVAL 1 DAY) IF isodow(day) < 6])
        AS estimated_lead_time
FROM estimates
