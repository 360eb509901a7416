-- uses: customer_journey
-- later: synced_journey
SELECT synced_journey.*, customer_journey.stage_code AS stage_before
FROM synced_journey LEFT JOIN customer_journey USING (contract_id)
