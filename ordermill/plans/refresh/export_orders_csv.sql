SELECT
    year(OrderDate)::INTEGER AS order_year,
    count(*) AS row_count,
    coalesce(sum(TotalLineExtendedPrice), 0) AS revenue,
    count(*) FILTER (LeadTimeInBusinessDays IS NULL) AS null_lead_times,
    count(DISTINCT AccountNumber) AS account_count,
    coalesce(sum(length(OrderNote)), 0)::BIGINT AS note_chars
FROM publish_orders
GROUP BY ALL
