-- uses: period_scorecard labour place_hierarchy visits counted_contracts period_weeks
WITH uganda AS (
    SELECT country, level, name, month, week_key, n_weeks, contracts_built, sqme_built, sqme_target,
        masons_on_timesheet, collected_not_built, cash_received
    FROM period_scorecard
    WHERE country = 'Uganda' AND month BETWEEN DATE '2026-02-01' AND DATE '2026-08-01'
),
-- The window ends with August, which leaves the third quarter two months long.
cut AS (
    FROM uganda WHERE NOT (week_key = 'Q' AND month = DATE '2026-07-01')
    UNION ALL
    SELECT country, level, name, DATE '2026-07-01', 'Q', 8, sum(contracts_built)::BIGINT, sum(sqme_built),
        sum(sqme_target),
        (
            SELECT count(DISTINCT mason_id) FROM labour JOIN place_hierarchy AS place USING (country, unit)
            WHERE kind = 'work' AND day BETWEEN DATE '2026-07-01' AND DATE '2026-08-31'
                AND (place.country, place.level, place.name) = (uganda.country, uganda.level, uganda.name)
        ),
        arg_max(collected_not_built, month), sum(cash_received)
    FROM uganda
    WHERE week_key = '1234' AND month >= DATE '2026-07-01'
    GROUP BY country, level, name
),
standings AS (
    SELECT name, month, week_key, level,
        row_number() OVER (PARTITION BY month, week_key
            ORDER BY -round(sqme_built / sqme_target, 12), name) AS rank_sqme
    FROM cut
    WHERE level = 'branch' AND sqme_target > 0
),
carried_over AS (
    SELECT name, (month + to_months(if(week_key = 'Q', 3, 1)))::DATE AS month, week_key, level, rank_sqme AS rank_prev
    FROM standings
),
-- First checks are sought from six months before the window, which is a month later than for the whole year.
verdicts AS (
    SELECT contract_id, min(date_c) AS qa_date, bool_and(passed) AS all_passed
    FROM (
        SELECT DISTINCT ON (contract_id, step) * FROM visits
        WHERE by_qa AND step IS NOT NULL AND date_c >= DATE '2025-08-01'
        ORDER BY date_c, created_date NULLS FIRST, id
    )
    GROUP BY ALL
),
checks AS (
    SELECT level, place_hierarchy.name, month, week_key, count(*) AS measured, count(*) FILTER (all_passed) AS passes
    FROM verdicts
    JOIN counted_contracts USING (contract_id)
    JOIN place_hierarchy USING (country, unit)
    JOIN period_weeks ON qa_date BETWEEN week_start AND week_end
    WHERE rules = 'scorecard' AND is_job AND country = 'Uganda' AND qa_date < DATE '2026-09-01'
    GROUP BY ALL
)
SELECT cut.*, rank_sqme, rank_prev - rank_sqme AS rank_move, ifnull(measured, 0) AS qa_measured,
    ifnull(passes, 0) AS qa_passed, passes / measured AS pct_qa_pass
FROM cut NATURAL LEFT JOIN standings NATURAL LEFT JOIN carried_over NATURAL LEFT JOIN checks
