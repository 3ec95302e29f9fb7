-- Published order lines with their published product rows: the input of most reports.
SELECT
    line.*,
    year(OrderDate)::INTEGER AS year,
    coalesce(TotalLineExtendedPrice, 0) AS line_revenue,
    Color,
    ProductCategoryName,
    ProductSubCategoryName,
    ListPrice,
    StandardCost
FROM publish_orders AS line
LEFT JOIN publish_product USING (ProductID)
