-- uses: placed_contracts
WITH activity AS (
    FROM (SELECT cso_id, unnest([signed, collected]) AS day FROM placed_contracts WHERE is_open)
    WHERE day <= DATE '2026-09-17'
)
SELECT id AS cso_id, month, (SELECT max(day) FROM activity WHERE activity.cso_id = id AND day < month) AS last_active
FROM people, (SELECT make_date(2026, n, 1) AS month FROM range(1, 10) AS months (n))
WHERE employee_status_c = 'Active'
    AND trim(staff_position_c, ' ') IN ('Customer Sales Officer', 'Sales Agent', 'Sales Rep')
    AND (last_day(month) < hire_date_c) IS NOT TRUE
    AND NOT EXISTS (FROM activity WHERE activity.cso_id = id AND date_trunc('month', day) = month)
