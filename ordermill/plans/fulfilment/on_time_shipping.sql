SELECT
    date_trunc('month', OrderDate)::DATE AS order_month,
    OnlineOrderFlag,
    count(*) AS order_count,
    count(*) FILTER (outcome = 'unshipped') AS unshipped,
    count(*) FILTER (outcome = 'unmeasurable') AS unmeasurable,
    count(*) FILTER (outcome = 'on_time') AS on_time,
    count(*) FILTER (outcome = 'late') AS late,
    avg(CASE outcome WHEN 'on_time' THEN 1 WHEN 'late' THEN 0 END) AS on_time_rate
FROM (
    SELECT *, CASE
        WHEN ShipDate IS NULL THEN 'unshipped'
        WHEN is_month_only OR ShipDate::DATE < OrderDate::DATE THEN 'unmeasurable'
        WHEN LeadTimeInBusinessDays <= 5 THEN 'on_time'
        ELSE 'late'
    END AS outcome
    FROM timed_headers
    WHERE ChangeID IS NULL AND is_current AND OrderDate IS NOT NULL
)
GROUP BY ALL
