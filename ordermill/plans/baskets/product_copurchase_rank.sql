WITH RECURSIVE
    arcs AS (
        SELECT product_a AS ProductID, product_b AS neighbor, pair_orders FROM products_bought_together
        UNION ALL
        SELECT product_b, product_a, pair_orders FROM products_bought_together
    ),
    nodes AS (
        SELECT
            ProductID,
            count(*) AS neighbor_count,
            sum(pair_orders)::BIGINT AS total_weight,
            1 / count(*) OVER () AS even_share
        FROM arcs
        GROUP BY ProductID
    ),
    scores (step, ProductID, score) AS (
        SELECT 0, ProductID, even_share FROM nodes
        UNION ALL
        SELECT step + 1, neighbor, 0.15 * max(even_share) + 0.85 * sum(score * pair_orders / total_weight)
        FROM scores JOIN nodes USING (ProductID) JOIN arcs USING (ProductID)
        WHERE step < 10
        GROUP BY step, neighbor
    )
SELECT ProductID, neighbor_count, total_weight, score
FROM nodes
JOIN scores USING (ProductID)
WHERE step = 10
