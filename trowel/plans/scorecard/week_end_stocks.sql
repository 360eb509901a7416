-- uses: known_units period_weeks stocked_jobs
SELECT country, unit, week_end, count(*) FILTER (is_onsite) AS jobs_onsite,
    count(DISTINCT mason_id) FILTER (is_onsite) AS masons_onsite, count(*) FILTER (is_backlog) AS backlog_jobs
FROM (SELECT DISTINCT country, unit, week_end FROM known_units, period_weeks)
LEFT JOIN (FROM stocked_jobs WHERE rules = 'scorecard') USING (country, unit, week_end)
GROUP BY ALL
