-- uses: labour calendar_days
WITH wages AS (
    SELECT country, bar, mason_id, date_trunc('month', day)::DATE AS month, sum(pay) AS pay
    FROM labour
    WHERE kind = 'pay' AND day < DATE '2026-10-01'
    GROUP BY ALL
),
pay_days AS (SELECT month, count(*) AS wednesdays FROM calendar_days WHERE dayname(day) = 'Wednesday' GROUP BY ALL)
SELECT country, month, count(*) AS masons_paid, sum(pay)::DOUBLE / count(*) AS avg_pay, wednesdays,
    avg_pay / wednesdays AS weekly_actual, (bar * wednesdays)::DOUBLE AS threshold, (4 * bar)::DOUBLE AS flat_bar,
    count(*) FILTER (pay >= bar * wednesdays) AS masons_productive
FROM wages JOIN pay_days USING (month)
GROUP BY country, month, wednesdays, bar
