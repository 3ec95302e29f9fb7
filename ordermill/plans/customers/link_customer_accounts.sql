-- Each customer id travels along shared accounts to every greater id that it can reach.
WITH RECURSIVE
    uses AS (SELECT DISTINCT CustomerID, AccountNumber FROM store_order_header),
    reached (origin, CustomerID) AS (
        SELECT CustomerID, CustomerID FROM uses
        UNION
        SELECT origin, other.CustomerID
        FROM (SELECT DISTINCT origin, AccountNumber FROM reached JOIN uses USING (CustomerID))
        JOIN uses AS other USING (AccountNumber)
        WHERE other.CustomerID > origin
    ),
    members AS (SELECT CustomerID, min(origin) AS group_id FROM reached GROUP BY ALL),
    sizes AS (
        SELECT
            group_id,
            count(DISTINCT CustomerID) AS group_size,
            count(DISTINCT AccountNumber) AS group_accounts
        FROM members JOIN uses USING (CustomerID)
        GROUP BY ALL
    )
SELECT CustomerID, group_id, group_size, group_accounts
FROM members
JOIN sizes USING (group_id)
