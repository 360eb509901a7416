-- uses: cash_lines
SELECT country, unit, paid_on, count(*) AS instalments, sum(amount::DECIMAL(20, 4))::DOUBLE AS cash_received
FROM cash_lines
WHERE NOT is_contractor
GROUP BY ALL
