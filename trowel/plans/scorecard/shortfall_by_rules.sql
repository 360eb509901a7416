-- uses: people_by_rules scorecard_targets unit_period_targets period_spine place_hierarchy
WITH gaps AS (
    SELECT rules, country, name AS unit, month, week_key, masons_on_timesheet AS working,
        min_masons - masons_total AS masons, min_csos - csos_active AS sellers, n_weeks
    FROM people_by_rules NATURAL JOIN scorecard_targets NATURAL JOIN period_spine
    WHERE level IN ('territory', 'branch')
)
SELECT rules, country, level, name, month, week_key,
    sum((gaps.masons + abs(gaps.masons)) / 2) AS masons_to_hire, count(*) FILTER (gaps.masons > 0) AS territories_short,
    sum((sellers + abs(sellers)) / 2) AS csos_short, count(*) FILTER (sellers > 0) AS units_short_csos,
    sum(working * monthly_standard * n_weeks / 4) AS expected_builds,
    if(sum(working) FILTER (monthly_standard IS NOT NULL) > 0,
        expected_builds / sum(working) FILTER (monthly_standard IS NOT NULL),
        avg(monthly_standard * n_weeks / 4)) AS usual_builds_per_mason
FROM gaps
LEFT JOIN unit_period_targets USING (country, unit, month, week_key)
JOIN place_hierarchy USING (country, unit)
GROUP BY rules, country, level, name, month, week_key
