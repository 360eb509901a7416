-- uses: scorecard_by_rules
WITH card AS (SELECT * EXCLUDE (rules) FROM scorecard_by_rules WHERE rules = 'scorecard'),
standings AS (
    SELECT country, level, name, month, week_key,
        row_number() OVER (PARTITION BY country, level, month, week_key
            ORDER BY -round(pct_of_sqme_target, 12), name) AS rank_sqme
    FROM card
    WHERE level NOT IN ('manager', 'country') AND sqme_target > 0
),
carried_over AS (
    SELECT country, level, name, (month + to_months(if(week_key = 'Q', 3, 1)))::DATE AS month, week_key,
        rank_sqme AS rank_prev
    FROM standings
)
SELECT country, level, name, month, week_key, parent, manager, region, n_units, month_label, period_label, n_weeks,
    is_single_week, is_quarter, is_whole_month, is_complete, period_start, period_end, wednesdays, contracts_sold,
    contracts_collected, contracts_built, sqme_sold, sqme_collected, sqme_built, paint_sold, paint_collected,
    paint_built, paint_sqme_sold, paint_sqme_collected, paint_sqme_built, sold_then_paid, collected_today, floors_built,
    plasters_built, other_built, builds_on_time, builds_late, revenue, cash_received, qa_measured, qa_passed,
    csos_active, masons_built, masons_on_timesheet, masons_paid, mason_earnings, masons_productive, masons_onsite,
    masons_assigned, masons_total, collected_not_built, has_targets, n_targeted, build_target, sqme_target,
    sales_target, sqme_sales_target, min_masons, min_csos, revenue_target, masons_to_hire, territories_short,
    csos_short, units_short_csos, expected_builds, usual_builds_per_mason, pct_of_build_target, pct_of_sqme_target,
    pct_of_sales_target, pct_of_sqme_sales_target, pct_of_coll_target, pct_of_sqme_coll_target, pct_sold_then_paid,
    pct_on_time, earnings_per_mason, pct_masons_productive, builds_per_mason, pct_build_productivity, contracts_per_cso,
    usual_contracts_per_cso, pct_sales_productivity, pct_coll_productivity, currency, weekly_threshold,
    pct_of_revenue_target, pct_qa_pass, waiting_per_mason, rank_sqme, rank_prev,
    rank_prev - rank_sqme AS rank_move
FROM card NATURAL LEFT JOIN standings NATURAL LEFT JOIN carried_over
