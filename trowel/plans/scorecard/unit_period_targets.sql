-- uses: unit_month_targets period_weeks
SELECT country, unit, period_weeks.month, week_key,
    sum(build_target::DECIMAL(20, 6)) * 0.25 AS builds, sum(sqme_target::DECIMAL(20, 6)) * 0.25 AS area,
    round(avg(min_productive_masons), 12) AS masons, avg(min_build_productivity) AS monthly_standard
FROM period_weeks JOIN unit_month_targets ON unit_month_targets.month = week_month
GROUP BY ALL
