-- uses: counted_contracts stocked_jobs first_pass_quality calendar_days
WITH dated AS (
    FROM (
        SELECT rules, contract_id, unnest(['sold', 'collected', 'built', 'checked']) AS event,
            unnest([signed, collected, completed, qa_date]) AS day
        FROM counted_contracts LEFT JOIN first_pass_quality USING (contract_id)
    )
    WHERE day BETWEEN DATE '2026-01-01' AND DATE '2026-09-17'
    UNION ALL SELECT rules, contract_id, 'onsite', week_end FROM stocked_jobs WHERE is_onsite
    UNION ALL SELECT rules, contract_id, 'backlog', week_end FROM stocked_jobs WHERE is_backlog
)
SELECT contract_id, event, week_start, country, unit, cso_id, mason_id, product, is_job, sqme::DOUBLE AS sqme
FROM dated JOIN calendar_days USING (day) JOIN counted_contracts USING (rules, contract_id)
WHERE rules = 'scorecard'
