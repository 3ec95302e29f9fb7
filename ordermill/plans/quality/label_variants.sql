WITH spellings AS (
    SELECT
        column_name,
        label,
        count(DISTINCT row_no) AS product_rows,
        count(SalesOrderDetailID) AS line_count,
        coalesce(sum(TotalLineExtendedPrice), 0) AS revenue
    FROM (
        FROM (SELECT *, row_number() OVER () AS row_no FROM store_products)
        UNPIVOT (label FOR column_name IN (Color, ProductCategoryName, ProductSubCategoryName))
    )
    LEFT JOIN (FROM typed_lines WHERE ChangeID IS NULL) USING (ProductID)
    GROUP BY ALL
)
SELECT
    *,
    first_value(label) OVER (
        PARTITION BY column_name, regexp_extract_all(lower(label), '[^\s\p{Z}]+')
        ORDER BY product_rows DESC, label
    ) AS usual_label
FROM spellings
QUALIFY label <> usual_label
