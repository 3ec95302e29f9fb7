WITH RECURSIVE
    all_baskets AS (SELECT count(DISTINCT basket) FROM basket_items),
    occurrences (basket, items) AS (
        SELECT DISTINCT basket, []::BIGINT[] FROM basket_items
        UNION ALL
        SELECT basket, list_append(items, item)
        FROM occurrences JOIN basket_items USING (basket)
        WHERE len(items) = 0 OR item > items[-1]
        QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(20, (FROM all_baskets) / 1000)
    )
SELECT
    array_to_string(items, ',') AS product_ids,
    len(items)::INTEGER AS set_size,
    count(*) AS order_count,
    count(*) / (FROM all_baskets) AS support
FROM occurrences
WHERE len(items) > 1
GROUP BY items
