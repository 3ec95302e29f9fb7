-- The header rows that stand after the change feed.
FROM timed_headers
QUALIFY count(ChangeID) OVER (PARTITION BY SalesOrderID) = 0 OR (is_current AND NOT IsDeleted)
