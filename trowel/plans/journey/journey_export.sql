-- uses: customer_journey
SELECT contract_id, app_bucket, country, branch, customer_name, customer_phone, cso_name, signed, days_in_stage,
    pct_paid, sqme, outstanding_amount
FROM customer_journey
WHERE app_bucket IS NOT NULL
