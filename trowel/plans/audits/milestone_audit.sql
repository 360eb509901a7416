-- uses: placed_contracts daily_balances
WITH stamps AS (
    SELECT contract_id, country, signed, value, unnest([50, 100])::BIGINT AS milestone, unnest([d50, d100]) AS stamp
    FROM placed_contracts
    WHERE is_master AND in_operation AND value > 0
),
compared AS (
    SELECT stamps.*, min(paid_on) FILTER (100 * balance >= milestone * value) AS true_day
    FROM stamps LEFT JOIN daily_balances USING (contract_id)
    GROUP BY ALL
)
SELECT country, milestone,
    CASE
        WHEN stamp IS NULL THEN if(true_day IS NULL, 'not due', 'never stamped')
        WHEN stamp NOT BETWEEN signed AND DATE '2026-09-17' THEN 'impossible date'
        WHEN true_day IS NULL THEN 'not backed by cash'
        ELSE if(stamp = true_day, 'agrees', 'other day')
    END AS finding,
    count(*) AS contracts
FROM compared
GROUP BY ALL
