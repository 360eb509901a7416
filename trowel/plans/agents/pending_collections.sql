-- uses: placed_contracts journey_stage journey_payment
SELECT country, cso_id, count(*) AS pending, sum(outstanding_amount::DECIMAL(20, 4))::DOUBLE AS owed,
    count(*) FILTER (is_zero_paid) AS zero_paid, count(*) FILTER (DATE '2026-09-17' - signed > 365) AS over_a_year,
    min(signed) AS oldest_signed
FROM placed_contracts JOIN journey_stage USING (contract_id) JOIN journey_payment USING (contract_id)
WHERE is_open AND stage_code IN ('A', 'B') AND collected IS NULL
GROUP BY ALL
