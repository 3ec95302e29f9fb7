SELECT
    * EXCLUDE (sorted),
    sorted[1] AS min_days,
    sorted[(50 * measured_lines + 99) // 100] AS p50_days,
    sorted[(90 * measured_lines + 99) // 100] AS p90_days,
    sorted[(99 * measured_lines + 99) // 100] AS p99_days,
    sorted[measured_lines] AS max_days
FROM (
    SELECT
        ProductCategoryName,
        OnlineOrderFlag,
        count(*) AS line_count,
        count(LeadTimeInBusinessDays) AS measured_lines,
        list(LeadTimeInBusinessDays ORDER BY LeadTimeInBusinessDays NULLS LAST) AS sorted
    FROM product_lines
    GROUP BY ALL
)
