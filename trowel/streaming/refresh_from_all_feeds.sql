-- uses: refresh_agent_cash
-- later: synced_journey
SELECT 'cash' AS dataset, country, cso_id, day, unit, cash_received, revenue_completed, commission, weekly_cash_target
FROM refresh_agent_cash
UNION ALL BY NAME
SELECT 'journey' AS dataset, country, contract_id, started, stage_code, days_in_stage, outstanding_amount, cleanup_reason
FROM synced_journey
