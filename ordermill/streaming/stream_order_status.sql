SELECT
    SalesOrderID,
    ChangeID,
    count(DISTINCT ChangeID) OVER (PARTITION BY SalesOrderID) AS change_count,
    CASE WHEN IsDeleted THEN 'deleted' WHEN ShipDate IS NULL THEN 'open' ELSE 'shipped' END AS status,
    CASE WHEN NOT IsDeleted THEN OrderDate END AS OrderDate,
    CASE WHEN NOT IsDeleted THEN ShipDate END AS ShipDate,
    CASE WHEN NOT IsDeleted THEN LeadTimeInBusinessDays END AS LeadTimeInBusinessDays
FROM timed_headers
WHERE ChangeID IS NOT NULL
QUALIFY is_current
