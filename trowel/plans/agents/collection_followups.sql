-- uses: placed_contracts customer_journey journey_payment
SELECT contract_id, country, unit, cso_id, cso_name, customer_name, customer_phone, signed,
    days_in_stage AS days_since_payment, outstanding_amount AS owed,
    list_max([0, (gate::DECIMAL(3, 2) * value - cash_paid)::DOUBLE]) AS short_of_gate
FROM customer_journey
NATURAL JOIN (SELECT contract_id, gate FROM journey_payment)
NATURAL JOIN (SELECT contract_id, unit, cso_id, value, cash_paid FROM placed_contracts
    WHERE is_open AND collected IS NULL)
WHERE stage_code IN ('A', 'B')
