-- uses: journey_stage journey_dates journey_payment placed_contracts
WITH checks AS (
    SELECT contract_id, stage_code, list_filter([
        ('signed date in the future', signed > DATE '2026-09-17'),
        ('no product or price recorded', signed IS NOT NULL AND nullif(product_text, '') IS NULL AND value <= 0),
        ('completion date in the future', product <> 'Repair' AND completed > DATE '2026-09-17'),
        ('completed before signing', product <> 'Repair' AND completed < signed),
        ('completion date before work started', product <> 'Repair' AND completed < started),
        ('final eval pass but no completion date', stage_code = 'P'),
        ('completed but never contracted', stage_code = 'L' AND signed IS NULL),
        ('completed without final eval record',
            stage_code = 'L' AND track = 'floor' AND final_floor_evaluation_result_c IS DISTINCT FROM 'Pass'),
        ('completed but not fully paid',
            stage_code IN ('L', 'N') AND pct_paid < 1 AND NOT is_free AND type_c IS DISTINCT FROM 'Loan Contract')
    ], lambda rule: rule[2]) AS broken
    FROM placed_contracts
    JOIN journey_stage USING (contract_id)
    JOIN journey_payment USING (contract_id)
    JOIN (SELECT contract_id, started FROM journey_dates) USING (contract_id)
)
SELECT contract_id, stage_code, broken[1][1] AS cleanup_reason FROM checks WHERE len(broken) > 0
