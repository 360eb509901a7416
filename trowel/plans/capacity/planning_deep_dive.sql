-- uses: worker_weekly labour known_units capacity_constraints focus_ranking
WITH names AS (
    SELECT DISTINCT ON (mason_id) mason_id, mason AS newest
    FROM labour SEMI JOIN known_units USING (country, unit)
    WHERE day BETWEEN DATE '2026-07-01' AND DATE '2026-09-14' AND mason IS NOT NULL
    ORDER BY day DESC, mason DESC
),
masons AS (
    SELECT country, level, name, mason_id, ifnull(any_value(newest), mason_id) AS mason_name,
        ifnull(max(pct_of_threshold) FILTER (week_start = DATE '2026-08-15'), 0) AS pct_1,
        ifnull(max(pct_of_threshold) FILTER (week_start = DATE '2026-08-22'), 0) AS pct_2,
        ifnull(max(pct_of_threshold) FILTER (week_start = DATE '2026-09-01'), 0) AS pct_3,
        ifnull(max(pct_of_threshold) FILTER (week_start = DATE '2026-09-08'), 0) AS pct_4,
        sum(earnings::DECIMAL(20, 4))::DOUBLE AS approved_pay,
        sum(if(week_start >= DATE '2026-09-01', builds_completed, 0))::BIGINT AS builds
    FROM worker_weekly LEFT JOIN names USING (mason_id)
    WHERE week_start BETWEEN DATE '2026-08-15' AND DATE '2026-09-08'
    GROUP BY country, level, name, mason_id
)
SELECT masons.*, 2::BIGINT AS builds_target, collected_not_built, constraint_type, is_focus,
    array_to_string([if(share >= 1, 'G', if(share >= 0.8, 'A', 'R')) FOR share IN [pct_1, pct_2, pct_3, pct_4]], '') AS form
FROM masons
JOIN capacity_constraints USING (country, level, name)
JOIN focus_ranking USING (country, level, name)
WHERE month = DATE '2026-09-01' AND week_key = '12' AND week_end = DATE '2026-09-14'
