-- uses: placed_timesheets countries
WITH staffed AS (FROM placed_timesheets JOIN countries USING (country)
    WHERE mason_id IS NOT NULL AND NOT fivetran_deleted)
SELECT id, country, bar, unit, mason_id, mason, 'work' AS kind, start_date AS day, NULL AS pay
FROM staffed WHERE start_date IS NOT NULL
UNION ALL
SELECT id, country, bar, unit, mason_id, mason, 'pay', end_date, amount
FROM staffed WHERE end_date IS NOT NULL AND NOT is_deleted AND status = 'Approved'
