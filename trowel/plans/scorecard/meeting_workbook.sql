-- uses: meeting_focus_lists period_scorecard quality_focus_lists quality_scorecard
WITH territories AS (
    FROM meeting_focus_lists JOIN period_scorecard USING (country, name)
    WHERE level = 'territory' AND is_whole_month AND month = DATE '2026-09-01'
),
branches AS (
    FROM quality_focus_lists JOIN quality_scorecard USING (country)
    WHERE country = 'Rwanda' AND level = 'branch' AND name = branch
        AND grain = 'month' AND period_start = DATE '2026-09-01'
)
SELECT list_name AS block, position, name, manager, contracts_sold, sales_target, pct_of_sales_target,
    contracts_collected, build_target AS coll_target, pct_of_coll_target, csos_active, min_csos, contracts_per_cso
FROM territories WHERE list_name = 'sales'
UNION ALL BY NAME
SELECT list_name AS block, position, name, sqme_built, sqme_target, pct_of_sqme_target, contracts_built,
    masons_on_timesheet, masons_assigned, min_masons, masons_to_hire, builds_per_mason, 3::DOUBLE AS target_per_mason
FROM territories WHERE list_name LIKE 'builds %'
UNION ALL BY NAME
SELECT list_name AS block, position, name, visits, passed, rework, not_ready, pass_rate, rework_rate, not_ready_rate,
    pass_target
FROM branches WHERE list_name = 'pass rate'
UNION ALL BY NAME
SELECT list_name AS block, position, name, spot_checks, matched, match_rate, pass_target
FROM branches WHERE list_name = 'agreement'
