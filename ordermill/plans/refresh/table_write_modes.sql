SELECT
    step,
    write_mode,
    outcome,
    count(SalesOrderDetailID) AS row_count,
    coalesce(sum(OrderQty), 0)::BIGINT AS units,
    coalesce(sum(UnitPrice), 0) AS price_total
FROM (
    VALUES
        (1, 'fail', 'written', true, false),
        (2, 'append', 'written', true, true),
        (3, 'fail', 'refused', true, true),
        (4, 'replace', 'written', false, true)
) AS steps (step, write_mode, outcome, holds_lines, holds_changes)
LEFT JOIN typed_lines ON if(ChangeID IS NULL, holds_lines, holds_changes AND NOT IsDeleted)
GROUP BY ALL
