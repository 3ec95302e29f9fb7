WITH
    old_rows AS (SELECT * EXCLUDE (ModifiedDate, ModifiedDate_header) FROM publish_orders),
    new_rows AS (SELECT * EXCLUDE (ModifiedDate, ModifiedDate_header) FROM merge_publish_orders),
    differing AS (
        (FROM old_rows EXCEPT ALL FROM new_rows) UNION ALL (FROM new_rows EXCEPT ALL FROM old_rows)
    )
SELECT
    SalesOrderDetailID,
    CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed' ELSE 'removed' END
        AS change_type,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_after,
    coalesce(sum(TotalLineExtendedPrice) FILTER (NOT is_new), 0) AS revenue_before,
    coalesce(sum(TotalLineExtendedPrice) FILTER (is_new), 0) AS revenue_after
FROM (SELECT *, false AS is_new FROM old_rows UNION ALL SELECT *, true FROM new_rows)
SEMI JOIN differing USING (SalesOrderDetailID)
GROUP BY ALL
