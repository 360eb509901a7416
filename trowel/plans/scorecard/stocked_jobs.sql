-- uses: counted_contracts period_weeks
FROM (
    SELECT rules, contract_id, country, unit, week_end, mason_id,
        mason_id IS NOT NULL AND week_end - ifnull(collected, signed) BETWEEN 0 AND 90
            AND ifnull(completed > week_end, associated_project_status = 'In Progress') AS is_onsite,
        week_end - collected BETWEEN 0 AND 365 AND ifnull(completed > week_end, TRUE) AS is_backlog
    FROM counted_contracts, (SELECT DISTINCT week_end FROM period_weeks)
    WHERE is_job
)
WHERE is_onsite OR is_backlog
