-- uses: labour known_units worker_work_in_hand worker_quality worker_form_guide unit_month_targets countries
WITH this_quarter AS (
    FROM labour SEMI JOIN known_units USING (country, unit) WHERE day BETWEEN DATE '2026-07-01' AND DATE '2026-09-17'
),
workplaces AS (
    SELECT country, mason_id, sum(lines)::BIGINT AS lines, first(unit ORDER BY lines DESC, unit) AS work_unit
    FROM (SELECT country, mason_id, unit, count(*) AS lines FROM this_quarter WHERE kind = 'work' GROUP BY ALL)
    GROUP BY ALL
),
listed AS (
    SELECT *, coalesce(work_unit, built_unit, hand_unit) AS unit
    FROM workplaces NATURAL FULL JOIN worker_work_in_hand
    WHERE lines > 0 OR builds_completed + jobs_in_hand > 0
),
wages AS (SELECT country, mason_id, sum(pay)::DOUBLE AS pay FROM this_quarter GROUP BY ALL),
letters AS (
    SELECT country, mason_id, string_agg(if(is_productive, 'Y', 'N'), '' ORDER BY position) AS letters
    FROM worker_form_guide
    GROUP BY ALL
),
rates AS (
    SELECT country, unit, sqme_target / nullif(min_productive_masons, 0) / 4.33 AS weekly_rate
    FROM unit_month_targets
    WHERE month = DATE '2026-09-01'
)
SELECT country, mason_id, unit, if(lines > 0 OR builds_completed > 0, 'Working', 'Assigned, not started') AS status,
    ifnull(lines, 0) AS timesheets, coalesce(COLUMNS('^(builds_completed|sqme_completed|revenue)$'), 0),
    coalesce(COLUMNS('^builds_(on_time|late)$'), 0), pct_on_time, coalesce(COLUMNS('_in_hand$'), 0), weekly_rate,
    sqme_in_hand / nullif(weekly_rate, 0) AS time_needed_weeks, ifnull(pay, 0) AS earnings,
    earnings >= 12 * bar AS is_productive, ifnull(letters.letters, 'NNNNN') AS form, coalesce(COLUMNS('^qa_'), 0),
    pct_qa_pass
FROM listed
NATURAL JOIN countries
NATURAL LEFT JOIN wages
NATURAL LEFT JOIN letters
NATURAL LEFT JOIN rates
NATURAL LEFT JOIN worker_quality
