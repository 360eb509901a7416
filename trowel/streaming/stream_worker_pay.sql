-- uses: labour calendar_days
SELECT country, mason_id, week_start, count(*) AS lines, sum(pay)::DOUBLE AS earnings,
    (bar * wednesdays)::DOUBLE AS threshold, sum(pay) >= bar * wednesdays AS is_productive
FROM labour JOIN calendar_days USING (day)
WHERE kind = 'pay'
GROUP BY country, mason_id, week_start, bar, wednesdays
