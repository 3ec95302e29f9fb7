-- The books of each close, and of the month before the first, are worked out whole and then compared.
WITH receipts AS (
    SELECT date_trunc('month', min(ReceivedAt)) AS first_close, date_trunc('month', max(ReceivedAt)) AS last_close
    FROM (SELECT ReceivedAt FROM order_header_changes UNION ALL SELECT ReceivedAt FROM order_detail_changes)
), closes AS (
    SELECT unnest(generate_series(first_close - INTERVAL 1 MONTH, last_close, INTERVAL 1 MONTH)) AS closed FROM receipts
), known_lines AS (
    FROM typed_lines
    LEFT JOIN (SELECT DISTINCT ChangeID, ReceivedAt FROM order_detail_changes) USING (ChangeID)
    JOIN closes ON ReceivedAt IS NULL OR date_trunc('month', ReceivedAt) <= closed
    QUALIFY ChangeID IS NOT DISTINCT FROM max(ChangeID) OVER (PARTITION BY closed, SalesOrderDetailID)
        AND (ChangeID IS NULL OR NOT IsDeleted AND row_number() OVER (PARTITION BY closed, ChangeID) = 1)
), known_headers AS (
    FROM typed_headers
    LEFT JOIN (SELECT DISTINCT ChangeID, ReceivedAt FROM order_header_changes) USING (ChangeID)
    JOIN closes ON ReceivedAt IS NULL OR date_trunc('month', ReceivedAt) <= closed
    QUALIFY ChangeID IS NOT DISTINCT FROM max(ChangeID) OVER (PARTITION BY closed, SalesOrderID)
        AND (ChangeID IS NULL OR NOT IsDeleted AND row_number() OVER (PARTITION BY closed, ChangeID) = 1)
), books AS (
    SELECT closed, date_trunc('month', OrderDate) AS ordered, count(*) AS lines, sum(TotalLineExtendedPrice) AS amount
    FROM known_lines JOIN known_headers USING (closed, SalesOrderID)
    WHERE OrderDate IS NOT NULL
    GROUP BY ALL
)
SELECT
    closed::DATE AS close_month,
    ordered::DATE AS order_month,
    coalesce(books.lines, 0) AS line_count,
    coalesce(books.amount, 0) AS revenue,
    CASE WHEN ordered < closed THEN revenue - coalesce(previous.amount, 0) END AS restatement
FROM books
FULL JOIN (SELECT * REPLACE (closed + INTERVAL 1 MONTH AS closed) FROM books) AS previous USING (closed, ordered)
WHERE ordered <= closed AND closed BETWEEN (SELECT first_close FROM receipts) AND (SELECT last_close FROM receipts)
