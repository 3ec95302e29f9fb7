-- The product master (null ChangeID) and its change feed, typed. is_current marks each key's
-- current row in the master, and its deciding change in the feed.
SELECT
    ProductID,
    CASE WHEN ProductName NOT IN (FROM missing_tokens) THEN ProductName END AS ProductName,
    coalesce(MakeFlag, '') NOT IN (FROM false_flags) AS MakeFlag,
    CASE WHEN Color NOT IN (FROM missing_tokens) THEN Color END AS Color,
    SafetyStockLevel,
    ReorderPoint,
    cost.money AS StandardCost,
    price.money AS ListPrice,
    mass.measure AS Weight,
    CASE WHEN ProductCategoryName NOT IN (FROM missing_tokens) THEN ProductCategoryName END
        AS ProductCategoryName,
    CASE WHEN ProductSubCategoryName NOT IN (FROM missing_tokens) THEN ProductSubCategoryName END
        AS ProductSubCategoryName,
    CASE WHEN Description NOT IN (FROM missing_tokens) THEN Description END AS Description,
    ModifiedDate,
    ChangeID,
    IsDeleted,
    row_number() OVER (
        PARTITION BY ProductID, ChangeID IS NULL
        ORDER BY ChangeID DESC, ModifiedDate DESC, raw.ProductName DESC, raw.MakeFlag DESC,
            raw.Color DESC, SafetyStockLevel DESC, ReorderPoint DESC, raw.StandardCost DESC,
            raw.ListPrice DESC, raw.Weight DESC, raw.ProductCategoryName DESC,
            raw.ProductSubCategoryName DESC, raw.Description DESC
    ) = 1 AS is_current
FROM (FROM products UNION ALL BY NAME FROM product_changes) AS raw
LEFT JOIN number_readings AS cost ON cost.written = raw.StandardCost
LEFT JOIN number_readings AS price ON price.written = raw.ListPrice
LEFT JOIN number_readings AS mass ON mass.written = raw.Weight
