-- uses: customer_journey
SELECT contract_id, country, app_bucket,
    row_number() OVER (PARTITION BY country, app_bucket
        ORDER BY days_in_stage DESC NULLS LAST, contract_id) AS position,
    ceil(position / 50)::BIGINT AS page, customer_name, customer_phone, cso_name, days_in_stage, pct_paid, sqme
FROM customer_journey
WHERE app_bucket <= 7 AND (customer_name ILIKE '%vé%' OR customer_phone ILIKE '%vé%' OR cso_name ILIKE '%vé%')
