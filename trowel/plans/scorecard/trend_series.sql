-- uses: period_scorecard
WITH points AS (
    SELECT 'month' AS series, * FROM period_scorecard WHERE is_whole_month
    UNION ALL
    SELECT 'week', * FROM period_scorecard WHERE is_single_week AND is_complete
    QUALIFY dense_rank() OVER (ORDER BY period_start DESC) <= 5
)
SELECT country, level, name, series,
    row_number() OVER (PARTITION BY country, level, name, series ORDER BY points.period_start) AS point,
    points.period_start, points.pct_of_sqme_target, points.pct_of_sales_target, points.pct_of_coll_target,
    points.masons_on_timesheet, points.earnings_per_mason, points.csos_active, points.contracts_per_cso,
    whole.min_masons, whole.min_csos, whole.masons_to_hire, whole.csos_short
FROM points JOIN (FROM period_scorecard WHERE is_whole_month) AS whole USING (country, level, name, month)
