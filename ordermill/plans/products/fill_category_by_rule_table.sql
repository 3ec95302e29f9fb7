SELECT ProductID, ProductSubCategoryName, coalesce(ProductCategoryName, Category) AS ProductCategoryName, RuleID
FROM (SELECT *, row_number() OVER () AS row_no FROM store_products) AS product
LEFT JOIN category_rules
    ON product.ProductCategoryName IS NULL
    AND if(IsExact, ProductSubCategoryName = MatchText, contains(ProductSubCategoryName, MatchText))
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY Priority NULLS LAST, RuleID) = 1
