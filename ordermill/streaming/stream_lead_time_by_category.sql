SELECT
    ProductCategoryName,
    count(LeadTimeInBusinessDays) AS measured_lines,
    avg(LeadTimeInBusinessDays) AS average_lead_time
FROM sales_order_detail
LEFT JOIN corrected_headers USING (SalesOrderID)
LEFT JOIN publish_product USING (ProductID)
GROUP BY ALL
