-- uses: scorecard_by_rules
SELECT country, level, name, month, week_key, has_targets, contracts_sold, contracts_collected, contracts_built,
    sqme_sold, sqme_collected, sqme_built, csos_active, masons_on_timesheet, masons_assigned, masons_paid,
    mason_earnings, collected_not_built, build_target, sqme_target, sales_target, min_masons, min_csos, masons_to_hire,
    csos_short, usual_builds_per_mason, pct_build_productivity, pct_sales_productivity, pct_coll_productivity,
    contracts_built / nullif(contracts_collected, 0) AS build_coll_ratio,
    CASE
        WHEN NOT has_targets THEN 'NO TARGET SET'
        WHEN build_coll_ratio IS NULL THEN if(contracts_built > 0, 'SELL MORE', 'NO DATA')
        WHEN build_coll_ratio BETWEEN 0.85 AND 1.15 THEN 'BALANCED'
        ELSE if(build_coll_ratio < 1, 'BUILD MORE', 'SELL MORE')
    END AS constraint_type
FROM scorecard_by_rules
WHERE rules = 'planning' AND NOT is_quarter AND month >= DATE '2026-03-01'
