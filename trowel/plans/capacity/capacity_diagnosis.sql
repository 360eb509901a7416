-- uses: capacity_constraints
SELECT country, level, name, month, week_key,
    list_max([0, round(min_masons - contracts_built / nullif(usual_builds_per_mason, 0), 10)]) AS productivity_gap,
    list_max([0, round(min_csos * (1 - contracts_sold / nullif(sales_target, 0)), 10)]) AS cso_output_gap,
    if(masons_to_hire > 0 AND masons_to_hire + 1e-9 > productivity_gap, 'headcount',
        if(masons_on_timesheet = 0, 'nobody', 'output')) AS mason_cause,
    if(csos_short > 0 AND csos_short + 1e-9 > cso_output_gap, 'headcount',
        if(csos_active = 0, 'nobody', if(cso_output_gap = 0, 'on standard', 'output'))) AS cso_cause,
    CASE constraint_type
        WHEN 'BUILD MORE' THEN 'masons'
        WHEN 'SELL MORE' THEN if(ifnull(pct_sales_productivity, 0) - ifnull(pct_coll_productivity, 0) > 1e-9,
            'payments', 'csos')
        WHEN 'BALANCED' THEN if(ifnull(pct_sales_productivity, 0) - ifnull(pct_build_productivity, 0) > 1e-9, 'masons',
            'csos')
    END AS side
FROM capacity_constraints
