SELECT
    line.* EXCLUDE (ChangeID, IsDeleted, is_current, TotalLineExtendedPrice),
    header.* EXCLUDE (ChangeID, IsDeleted, is_current, is_month_only, SalesOrderID),
    TotalLineExtendedPrice
FROM (
    FROM typed_lines
    QUALIFY count(ChangeID) OVER (PARTITION BY SalesOrderDetailID) = 0 OR (is_current AND NOT IsDeleted)
) AS line
LEFT JOIN corrected_headers AS header USING (SalesOrderID)
