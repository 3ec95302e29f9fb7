SELECT
    ProductCategoryName,
    count(*) FILTER (NOT is_month_only) AS full_date_lines,
    count(*) FILTER (is_month_only) AS month_only_lines,
    avg(LeadTimeInBusinessDays) AS average_all,
    avg(LeadTimeInBusinessDays) FILTER (NOT is_month_only) AS average_full_date,
    avg(LeadTimeInBusinessDays) FILTER (is_month_only) AS average_month_only
FROM sales_order_detail
JOIN (FROM timed_headers WHERE ChangeID IS NULL) USING (SalesOrderID)
LEFT JOIN publish_product USING (ProductID)
WHERE LeadTimeInBusinessDays IS NOT NULL
GROUP BY ALL
