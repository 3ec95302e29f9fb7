-- Amounts are whole ten-thousandths here, so that the division is exact.
WITH
    weighed AS (
        SELECT
            *,
            (TotalOrderFreight * 10000)::HUGEINT AS freight,
            CASE
                WHEN max(TotalLineExtendedPrice) OVER (PARTITION BY SalesOrderID) > 0
                THEN (greatest(TotalLineExtendedPrice, 0) * 10000)::HUGEINT
                ELSE 1
            END AS weight
        FROM publish_orders_deduplicated
    ),
    shares AS (
        SELECT *, freight * weight // sum(weight) OVER (PARTITION BY SalesOrderID) AS part FROM weighed
    )
SELECT
    SalesOrderDetailID,
    SalesOrderID,
    ProductID,
    TotalOrderFreight,
    (0.0001 * CASE row_number() OVER (same_order ORDER BY weight DESC, SalesOrderDetailID)
        WHEN 1 THEN part + freight - sum(part) OVER same_order
        ELSE part
    END::DECIMAL(20, 0))::DECIMAL(19, 4) AS allocated_freight
FROM shares
WINDOW same_order AS (PARTITION BY SalesOrderID)
