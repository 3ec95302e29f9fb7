WITH
    stored AS (SELECT TotalLineExtendedPrice FROM typed_lines WHERE ChangeID IS NULL),
    entries (stage, sign, amount) AS (
        SELECT 'stored', 1, TotalLineExtendedPrice FROM stored
        UNION ALL SELECT 'header_fanout', 1, TotalLineExtendedPrice FROM publish_orders
        UNION ALL SELECT 'header_fanout', -1, TotalLineExtendedPrice FROM stored
        UNION ALL SELECT 'product_fanout', 1, TotalLineExtendedPrice FROM product_lines
        UNION ALL SELECT 'product_fanout', -1, TotalLineExtendedPrice FROM publish_orders
        UNION ALL SELECT if(year IS NULL, 'undated', 'reported'), 1, TotalLineExtendedPrice FROM product_lines
        UNION ALL SELECT unnest(['stored', 'header_fanout', 'product_fanout', 'undated', 'reported']), 0, NULL
    )
SELECT
    stage,
    sum(sign)::BIGINT AS line_count,
    (sum(sign) FILTER (amount IS NULL))::BIGINT AS unpriced_lines,
    coalesce(sum(sign * amount), 0) AS revenue
FROM entries
GROUP BY ALL
