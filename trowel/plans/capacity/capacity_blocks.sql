-- uses: capacity_constraints period_weeks place_hierarchy labour
WITH weeks AS (
    SELECT month, week_key, week_start, week_end, row_number() OVER (ORDER BY week_start) AS n
    FROM period_weeks
    WHERE week_key = week_no::VARCHAR AND month >= DATE '2026-03-01' AND week_end < DATE '2026-09-17'
),
reach AS (
    SELECT ending.week_end, ending.n >= 8 AS has_baseline, ending.n - part.n < 4 AS recent,
        part.month, part.week_key, part.week_start AS first_day, part.week_end AS last_day
    FROM weeks AS ending JOIN weeks AS part ON ending.n - part.n BETWEEN 0 AND 7
),
volumes AS (
    SELECT country, level, name, week_end, count(*) FILTER (recent) AS weeks_4w,
        sum(contracts_built) FILTER (recent)::BIGINT AS built_4w,
        sum(contracts_built) FILTER (NOT recent)::BIGINT AS built_prev_4w,
        sum(contracts_sold) FILTER (recent)::BIGINT AS sold_4w,
        sum(contracts_sold) FILTER (NOT recent)::BIGINT AS sold_prev_4w,
        sum(contracts_collected) FILTER (recent)::BIGINT AS coll_4w,
        sum(contracts_collected) FILTER (NOT recent)::BIGINT AS coll_prev_4w,
        sum(sqme_built) FILTER (recent) AS sqme_built_4w, sum(sqme_built) FILTER (NOT recent) AS sqme_built_prev_4w,
        sum(build_target) FILTER (recent) AS target_4w, sum(build_target) FILTER (NOT recent) AS target_prev_4w,
        sum(sales_target) FILTER (recent) AS sales_target_4w,
        sum(sales_target) FILTER (NOT recent) AS sales_target_prev_4w,
        sum(sqme_target) FILTER (recent) AS sqme_target_4w, sum(sqme_target) FILTER (NOT recent) AS sqme_target_prev_4w
    FROM capacity_constraints JOIN reach USING (month, week_key)
    GROUP BY ALL
),
crews AS (
    SELECT country, level, name, week_end, recent, count(DISTINCT mason_id) FILTER (kind = 'work') AS masons,
        sum(pay)::DOUBLE / count(DISTINCT mason_id) FILTER (kind = 'pay') AS epm
    FROM labour JOIN reach ON day BETWEEN first_day AND last_day JOIN place_hierarchy USING (country, unit)
    WHERE recent OR has_baseline
    GROUP BY ALL
)
SELECT volumes.*, ifnull(later.masons, 0) AS masons_4w, ifnull(earlier.masons, 0) AS masons_prev_4w,
    later.epm AS epm_4w, earlier.epm AS epm_prev_4w,
    masons_prev_4w > 0 AND 5 * masons_4w <= 4 * masons_prev_4w AS trig_masons,
    (earlier.epm > 0 AND round(ifnull(later.epm, 0) / earlier.epm, 12) <= 0.8) IS TRUE AS trig_earnings
FROM volumes
LEFT JOIN (FROM crews WHERE recent) AS later USING (country, level, name, week_end)
LEFT JOIN (FROM crews WHERE NOT recent) AS earlier USING (country, level, name, week_end)
