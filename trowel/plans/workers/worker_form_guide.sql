-- uses: labour known_units calendar_days
WITH recent AS (
    FROM labour SEMI JOIN known_units USING (country, unit) WHERE day BETWEEN DATE '2026-08-15' AND DATE '2026-09-17'
),
weeks AS (
    SELECT row_number() OVER (ORDER BY day) AS position, * EXCLUDE (day) FROM calendar_days
    WHERE day = week_start AND day BETWEEN DATE '2026-08-15' AND DATE '2026-09-17'
)
SELECT country, mason_id, position, week_start, format('W{} {}', week_no, strftime(week_start, '%b')) AS week_label,
    week_end < DATE '2026-09-17' AS is_complete,
    ifnull(sum(pay) FILTER (day BETWEEN week_start AND week_end), 0)::DOUBLE AS earnings,
    (bar * wednesdays)::DOUBLE AS threshold, earnings >= threshold AS is_productive
FROM recent, weeks
GROUP BY country, mason_id, position, week_start, week_end, week_no, wednesdays, bar
