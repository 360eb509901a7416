-- uses: counted_contracts
WITH held AS (
    SELECT *, completed BETWEEN DATE '2026-07-01' AND DATE '2026-09-17' AS done,
        (completed <= DATE '2026-09-17') IS NOT TRUE AND DATE '2026-09-17' - ifnull(gate_stamp, signed) BETWEEN 0
            AND 90 AS waiting
    FROM counted_contracts
    WHERE rules = 'scorecard' AND mason_id IS NOT NULL
)
SELECT country, mason_id, count(*) FILTER (done AND is_job) AS builds_completed,
    count(*) FILTER (done AND is_job AND build_on_time = 1) AS builds_on_time,
    count(*) FILTER (done AND is_job AND build_on_time = 0) AS builds_late,
    avg(build_on_time) FILTER (done AND is_job AND build_on_time IN (0, 1)) AS pct_on_time,
    sum(if(done, counted_sqme, 0))::DOUBLE AS sqme_completed, sum(if(done, value, 0))::DOUBLE AS revenue,
    count(*) FILTER (waiting AND is_job) AS jobs_in_hand, sum(if(waiting, counted_sqme, 0))::DOUBLE AS sqme_in_hand,
    min(unit) FILTER (done) AS built_unit, min(unit) FILTER (waiting) AS hand_unit
FROM held
WHERE done OR waiting
GROUP BY ALL
