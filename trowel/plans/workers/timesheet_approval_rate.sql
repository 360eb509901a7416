-- uses: calendar_days
SELECT country, week_start, count(*) AS lines, count(*) FILTER (status = 'Approved') AS approved,
    approved / lines AS approval_rate
FROM timesheets JOIN calendar_days ON day = end_date
WHERE country IS NOT NULL AND (is_deleted OR fivetran_deleted) IS FALSE
GROUP BY country, week_start
