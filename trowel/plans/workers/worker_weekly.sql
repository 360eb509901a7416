-- uses: labour placed_contracts place_hierarchy calendar_days countries
WITH activity AS (
    FROM (
        SELECT country, unit, mason_id, mason, kind, day, pay FROM labour
        UNION ALL BY NAME
        SELECT country, unit, mason_id, 'build' AS kind, completed AS day FROM placed_contracts
        WHERE is_master AND is_job AND product <> 'House' AND mason_id IS NOT NULL
    )
    JOIN place_hierarchy USING (country, unit)
    JOIN calendar_days USING (day)
    JOIN countries USING (country)
    WHERE day BETWEEN DATE '2025-03-01' AND DATE '2026-09-17' AND level IN ('territory', 'district', 'branch')
),
newest_names AS (
    SELECT DISTINCT ON (mason_id) mason_id, mason AS newest FROM activity WHERE mason IS NOT NULL
    ORDER BY day DESC, mason DESC
)
SELECT country, level, name, mason_id, week_start, ifnull(newest, mason_id) AS mason_name,
    format('W{} ({:02d}-{})', week_no, day(week_start), strftime(week_end, '%d %b')) AS week_label,
    week_end < DATE '2026-09-17' AS is_complete_week, count(*) FILTER (kind = 'work') AS timesheets,
    ifnull(sum(pay), 0)::DOUBLE AS earnings, count(*) FILTER (kind = 'build') AS builds_completed,
    (bar * wednesdays)::DOUBLE AS threshold, earnings / threshold AS pct_of_threshold,
    earnings >= threshold AS is_productive
FROM activity LEFT JOIN newest_names USING (mason_id)
GROUP BY country, level, name, mason_id, week_start, week_end, week_no, wednesdays, bar, newest
