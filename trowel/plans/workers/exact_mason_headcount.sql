-- uses: labour place_hierarchy
SELECT country, level, name, grain, date_trunc(grain, day)::DATE AS period_start, count(*) AS work_lines,
    count(DISTINCT mason_id) AS masons
FROM labour JOIN place_hierarchy USING (country, unit), unnest(['month', 'quarter', 'year']) AS grains (grain)
WHERE kind = 'work' AND day <= DATE '2026-09-17'
GROUP BY ALL
