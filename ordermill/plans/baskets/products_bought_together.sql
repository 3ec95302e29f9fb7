WITH members AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_items)
SELECT
    *,
    pair_orders / orders_a AS confidence_a_to_b,
    pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT basket) FROM members) / (orders_a * orders_b) AS lift
FROM (
    SELECT
        a.item AS product_a,
        b.item AS product_b,
        count(*) AS pair_orders,
        a.baskets AS orders_a,
        b.baskets AS orders_b
    FROM members AS a
    JOIN members AS b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL
)
WHERE pair_orders >= 5
