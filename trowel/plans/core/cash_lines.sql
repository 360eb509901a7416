-- uses: received placed_contracts
SELECT instalment_id, contract_id, cso_id, country, branch, unit, paid_on, amount::DOUBLE AS amount, is_contractor
FROM received JOIN placed_contracts USING (contract_id)
WHERE paid_on <= DATE '2026-09-17' AND in_operation AND product <> 'House'
