SELECT
    this.year,
    this.Color,
    this.revenue,
    (row_number() OVER (same_year ORDER BY this.revenue DESC, this.Color NULLS LAST))::INTEGER
        AS revenue_rank,
    this.revenue / nullif(sum(this.revenue) OVER same_year, 0) AS revenue_share,
    max(this.revenue) OVER same_year - this.revenue AS gap_to_top,
    earlier.revenue AS previous_revenue,
    CASE WHEN earlier.revenue > 0 THEN (this.revenue - earlier.revenue) / earlier.revenue END AS growth
FROM revenue_by_year_color AS this
LEFT JOIN revenue_by_year_color AS earlier
    ON earlier.year = this.year - 1 AND earlier.Color IS NOT DISTINCT FROM this.Color
WHERE this.year IS NOT NULL
WINDOW same_year AS (PARTITION BY this.year)
