-- uses: customer_journey placed_contracts
WITH phases (codes, phase) AS (
    VALUES ('AB', 'Sold, not paid'), ('CD', 'Paid, not started'), ('FGHIJK', 'In progress'),
        ('L', 'Finished this month')
)
SELECT country, unit, phase, count(*) AS contracts, sum(sqme::DECIMAL(20, 1))::DOUBLE AS sqme,
    sum(outstanding_amount::DECIMAL(20, 4))::DOUBLE AS owed, count(*) FILTER (is_zero_paid) AS zero_paid,
    count(*) FILTER (stage_code = 'C') AS waiting_on_materials, count(*) FILTER (days_in_stage > 30) AS over_30_days
FROM customer_journey
NATURAL JOIN (SELECT contract_id, unit FROM placed_contracts WHERE in_operation)
JOIN phases ON contains(codes, stage_code)
WHERE completed IS NULL OR completed >= DATE '2026-09-01'
GROUP BY ALL
