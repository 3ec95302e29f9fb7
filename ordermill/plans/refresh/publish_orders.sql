SELECT
    line.* EXCLUDE (ChangeID, IsDeleted, is_current, TotalLineExtendedPrice),
    header.* EXCLUDE (ChangeID, IsDeleted, is_current, is_month_only, SalesOrderID),
    TotalLineExtendedPrice
FROM (FROM typed_lines WHERE ChangeID IS NULL) AS line
LEFT JOIN (FROM timed_headers WHERE ChangeID IS NULL) AS header USING (SalesOrderID)
