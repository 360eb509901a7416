-- uses: journey_events
WITH positions AS (
    SELECT contract_id, country, make_date(2026, n, 1) AS month,
        max(if(event_date < make_date(2026, n, 1), step_no, 0)) AS from_step, max(step_no) AS to_step
    FROM journey_events JOIN range(1, 10) AS months (n) ON event_date < make_date(2026, n + 1, 1)
    GROUP BY ALL
)
SELECT country, month, from_step, to_step, count(*) AS contracts FROM positions GROUP BY ALL
