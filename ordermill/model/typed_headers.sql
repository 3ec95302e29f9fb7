-- The order headers (null ChangeID) and their change feed, typed. is_current marks each key's
-- current row in the main table, and its deciding change in the feed.
SELECT
    SalesOrderID,
    ordered.moment AS OrderDate,
    shipped.moment AS ShipDate,
    coalesce(OnlineOrderFlag, '') NOT IN (FROM false_flags) AS OnlineOrderFlag,
    CASE WHEN AccountNumber NOT IN (FROM missing_tokens) THEN AccountNumber END AS AccountNumber,
    CustomerID,
    person.whole AS SalesPersonID,
    carriage.money AS Freight,
    CASE WHEN OrderNote NOT IN (FROM missing_tokens) THEN OrderNote END AS OrderNote,
    ModifiedDate,
    ChangeID,
    IsDeleted,
    coalesce(regexp_full_match(raw.OrderDate, ' *\d{4}-\d\d *'), false) AS is_month_only,
    row_number() OVER (
        PARTITION BY SalesOrderID, ChangeID IS NULL
        ORDER BY ChangeID DESC, ModifiedDate DESC, raw.OrderDate DESC, raw.ShipDate DESC,
            raw.OnlineOrderFlag DESC, raw.AccountNumber DESC, CustomerID DESC,
            raw.SalesPersonID DESC, raw.Freight DESC, raw.OrderNote DESC
    ) = 1 AS is_current
FROM (FROM sales_order_header UNION ALL BY NAME FROM order_header_changes) AS raw
LEFT JOIN date_readings AS ordered ON ordered.written = raw.OrderDate
LEFT JOIN date_readings AS shipped ON shipped.written = raw.ShipDate
LEFT JOIN number_readings AS person ON person.written = raw.SalesPersonID
LEFT JOIN number_readings AS carriage ON carriage.written = raw.Freight
