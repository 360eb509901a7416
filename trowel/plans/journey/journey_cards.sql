-- uses: customer_journey waiting_houses
SELECT app_bucket::VARCHAR AS card, * FROM customer_journey
WHERE app_bucket <> 6 AND country IN ('Rwanda', 'Uganda', 'Kenya')
UNION ALL
SELECT awaited, customer_journey.* FROM waiting_houses JOIN customer_journey USING (contract_id)
