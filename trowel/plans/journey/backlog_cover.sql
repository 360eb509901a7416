-- uses: customer_journey
SELECT country, branch, count(*) AS contracts, sum(sqme::DECIMAL(20, 1))::DOUBLE AS sqme_waiting,
    max(days_in_stage) AS oldest_days, ifnull(any_value(rate), 0) AS monthly_rate,
    sqme_waiting / nullif(monthly_rate, 0) AS months_of_work
FROM customer_journey AS waiting, LATERAL (
    SELECT sum(done.sqme::DECIMAL(20, 1))::DOUBLE / 3 AS rate FROM customer_journey AS done
    WHERE done.country = waiting.country AND done.branch IS NOT DISTINCT FROM waiting.branch
        AND done.stage_code = 'L' AND done.completed BETWEEN DATE '2026-06-01' AND DATE '2026-08-31'
)
WHERE stage_code IN ('C', 'D') AND country IN ('Rwanda', 'Uganda', 'Kenya')
GROUP BY country, branch
