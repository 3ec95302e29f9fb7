SELECT
    ProductID,
    revenue,
    row_number() OVER best_first AS revenue_rank,
    sum(gain) OVER best_first / nullif(sum(gain) OVER (), 0) AS cumulative_share,
    CASE
        WHEN revenue <= 0 THEN 'C'
        WHEN sum(gain) OVER best_first - gain < 0.80 * sum(gain) OVER () THEN 'A'
        WHEN sum(gain) OVER best_first - gain < 0.95 * sum(gain) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT ProductID, coalesce(sum(TotalLineExtendedPrice), 0) AS revenue, greatest(revenue, 0) AS gain
    FROM typed_lines
    WHERE ChangeID IS NULL
    GROUP BY ProductID
)
WINDOW best_first AS (ORDER BY revenue DESC, ProductID)
