-- uses: placed_contracts calendar_days
WITH active AS (
    SELECT DISTINCT cso_id, date_trunc('month', unnest([signed, d50, d75, d100]))::DATE AS month
    FROM placed_contracts
    WHERE is_open AND cso_id IS NOT NULL
)
SELECT cso_id, month,
    greatest(count(*) FILTER ((day < hire_date_c AND hire_date_c <= last_day(month)) IS NOT TRUE), 1) AS days_available,
    name AS cso_name, days_available / day(last_day(month)) AS tenure_ratio, tenure_ratio < 0.999 AS is_part_month,
    (hire_date_c > month - INTERVAL 2 MONTH) IS TRUE AS is_new_cso,
    (employee_status_c = 'Active') IS TRUE AS is_active_staff,
    employee_status_c IS NULL AND hire_date_c IS NULL AS is_unverified_staff,
    trim(ifnull(staff_position_c, ''), ' ') IN ('', 'Customer Sales Officer', 'Sales Agent', 'Sales Rep') AS is_ranked
FROM active JOIN calendar_days USING (month) LEFT JOIN people ON id = cso_id
WHERE day <= DATE '2026-09-17'
GROUP BY cso_id, month, name, hire_date_c, employee_status_c, staff_position_c
