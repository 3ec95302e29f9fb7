WITH
    steps AS (
        SELECT
            ProductID, Color, ProductCategoryName, StandardCost, ListPrice,
            CASE WHEN ChangeID IS NOT NULL THEN ModifiedDate END AS valid_from,
            coalesce(IsDeleted, false) AS is_gone
        FROM filled_products
        WHERE ChangeID IS NOT NULL OR is_current
        QUALIFY row_number() OVER (PARTITION BY ProductID, valid_from ORDER BY ChangeID DESC) = 1
    ),
    turns AS (
        FROM steps
        WINDOW in_time AS (PARTITION BY ProductID ORDER BY valid_from NULLS FIRST)
        QUALIFY is_gone
            OR lag(is_gone, 1, true) OVER in_time
            OR Color IS DISTINCT FROM lag(Color) OVER in_time
            OR ProductCategoryName IS DISTINCT FROM lag(ProductCategoryName) OVER in_time
            OR StandardCost IS DISTINCT FROM lag(StandardCost) OVER in_time
            OR ListPrice IS DISTINCT FROM lag(ListPrice) OVER in_time
    )
SELECT
    ProductID,
    (count(*) FILTER (NOT is_gone) OVER in_time)::INTEGER AS version_no,
    Color, ProductCategoryName, StandardCost, ListPrice,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM turns
WINDOW in_time AS (PARTITION BY ProductID ORDER BY valid_from NULLS FIRST)
QUALIFY NOT is_gone
