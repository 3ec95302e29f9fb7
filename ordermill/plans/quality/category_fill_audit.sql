SELECT
    ProductSubCategoryName,
    ProductCategoryName,
    CASE
        WHEN ProductCategoryName IS NULL THEN 'unmapped'
        WHEN given_category IS NULL THEN 'derived'
        WHEN given_category <> rule_category THEN 'contradicted'
        ELSE 'given'
    END AS origin,
    count(DISTINCT row_no) AS product_rows,
    count(SalesOrderDetailID) AS line_count,
    coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
FROM (SELECT *, row_number() OVER () AS row_no FROM filled_products WHERE ChangeID IS NULL)
LEFT JOIN (FROM typed_lines WHERE ChangeID IS NULL) USING (ProductID)
GROUP BY ALL
