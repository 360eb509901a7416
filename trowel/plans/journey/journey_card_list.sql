-- uses: journey_cards
SELECT contract_id, country, card,
    row_number() OVER (PARTITION BY country, card ORDER BY days_in_stage DESC NULLS LAST, contract_id) AS position,
    ceil(position / 50)::BIGINT AS page, customer_name, customer_phone, cso_name, days_in_stage, pct_paid, sqme
FROM journey_cards
