-- uses: period_spine flows_by_rules people_by_rules scorecard_targets shortfall_by_rules countries
SELECT * EXCLUDE (bar, establishment), bar::DOUBLE AS weekly_threshold,
    strftime(month, '%B %Y') AS month_label, week_key = 'Q' AS is_quarter,
    week_key IN ('1', '2', '3', '4') AS is_single_week,
    contracts_sold / nullif(sales_target, 0) AS pct_of_sales_target,
    sqme_sold / nullif(sqme_sales_target, 0) AS pct_of_sqme_sales_target,
    sold_then_paid / nullif(contracts_sold, 0) AS pct_sold_then_paid,
    contracts_sold / nullif(csos_active, 0) AS contracts_per_cso,
    sales_target / min_csos AS usual_contracts_per_cso,
    pct_of_sales_target * min_csos / nullif(csos_active, 0) AS pct_sales_productivity,
    contracts_collected / nullif(build_target, 0) AS pct_of_coll_target,
    sqme_collected / nullif(sqme_target, 0) AS pct_of_sqme_coll_target,
    pct_of_coll_target * min_csos / nullif(csos_active, 0) AS pct_coll_productivity,
    contracts_built / nullif(build_target, 0) AS pct_of_build_target,
    sqme_built / nullif(sqme_target, 0) AS pct_of_sqme_target,
    contracts_built / nullif(expected_builds, 0) AS pct_build_productivity,
    builds_on_time / nullif(builds_on_time + builds_late, 0) AS pct_on_time,
    qa_passed / nullif(qa_measured, 0) AS pct_qa_pass,
    revenue / nullif(revenue_target, 0) AS pct_of_revenue_target,
    mason_earnings / nullif(masons_paid, 0) AS earnings_per_mason,
    masons_productive / nullif(masons_on_timesheet, 0) AS pct_masons_productive,
    contracts_built / nullif(masons_on_timesheet, 0) AS builds_per_mason,
    collected_not_built / nullif(masons_on_timesheet, 0) AS waiting_per_mason
FROM period_spine
NATURAL LEFT JOIN flows_by_rules
NATURAL LEFT JOIN people_by_rules
NATURAL LEFT JOIN scorecard_targets
NATURAL LEFT JOIN shortfall_by_rules
NATURAL LEFT JOIN countries
