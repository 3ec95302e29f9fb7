SELECT ProductCategoryName, avg(LeadTimeInBusinessDays) AS average_lead_time
FROM product_lines
GROUP BY ALL
