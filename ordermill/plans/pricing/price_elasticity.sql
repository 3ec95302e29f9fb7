SELECT
    ProductCategoryName,
    OnlineOrderFlag,
    line_count,
    CASE WHEN can_fit THEN slope END AS elasticity,
    CASE WHEN can_fit THEN at_zero END AS intercept,
    CASE WHEN can_fit THEN correlation ** 2 END AS r_squared
FROM (
    SELECT
        ProductCategoryName,
        OnlineOrderFlag,
        count(*) AS line_count,
        count(*) >= 30 AND max(x) - min(x) > 1e-14 AND max(y) > min(y) AS can_fit,
        regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS at_zero,
        corr(y, x) AS correlation
    FROM (
        SELECT *, ln((UnitPrice - UnitPriceDiscount) / ListPrice) AS x, ln(OrderQty) AS y
        FROM product_lines
        WHERE CustomerID IS NOT NULL AND OrderQty > 0 AND ListPrice > 0 AND UnitPrice > UnitPriceDiscount
    )
    GROUP BY ALL
)
