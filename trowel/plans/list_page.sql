-- uses: customer_journey
FROM customer_journey
QUALIFY row_number() OVER (PARTITION BY country ORDER BY days_in_stage DESC NULLS LAST, contract_id) <= 50
