-- Every day of this century's first half, with the week that it lies in.
WITH days AS (
    SELECT moment::DATE AS day, date_trunc('month', moment)::DATE AS month,
        1 + (day(moment) > 7)::INT + (day(moment) > 14)::INT + (day(moment) > 21)::INT AS week_no
    FROM range(DATE '2000-01-01', DATE '2050-01-01', INTERVAL 1 DAY) AS moments (moment)
)
SELECT *, min(day) OVER same_week AS week_start, max(day) OVER same_week AS week_end,
    count(*) FILTER (dayname(day) = 'Wednesday') OVER same_week AS wednesdays
FROM days
WINDOW same_week AS (PARTITION BY month, week_no)
