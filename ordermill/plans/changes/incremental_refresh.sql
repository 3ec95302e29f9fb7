WITH outputs (output_name, amount) AS (
    SELECT 'publish_product', coalesce(ListPrice, 0) FROM upsert_publish_product
    UNION ALL
    SELECT 'publish_orders', coalesce(TotalLineExtendedPrice, 0) FROM merge_publish_orders
    UNION ALL
    SELECT 'colour_revenue', revenue_after FROM restate_color_revenue WHERE top_after
    UNION ALL
    SELECT 'average_lead', coalesce(avg(LeadTimeInBusinessDays), 0)
    FROM merge_publish_orders LEFT JOIN upsert_publish_product USING (ProductID)
    GROUP BY ProductCategoryName
    UNION ALL
    SELECT unnest(['publish_product', 'publish_orders', 'colour_revenue', 'average_lead']), NULL
)
SELECT output_name, count(amount) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM outputs
GROUP BY ALL
