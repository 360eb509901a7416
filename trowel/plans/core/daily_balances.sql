-- uses: received
SELECT DISTINCT contract_id, paid_on, sum(amount) OVER (PARTITION BY contract_id ORDER BY paid_on) AS balance
FROM received
WHERE paid_on <= DATE '2026-09-17'
