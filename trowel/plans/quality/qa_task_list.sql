-- uses: visits placed_contracts
WITH tasks AS (
    SELECT DISTINCT qa_tasks.id AS task_id, opportunity_id AS contract_id, task_type, status, created_on,
        if(created_on > DATE '2026-09-17', 0, DATE '2026-09-17' - created_on) AS days_open,
        country, branch, unit, customer_name, ifnull(customer_phone, customer_mobile_phone) AS customer_phone,
        EXISTS (FROM visits WHERE visits.contract_id = opportunity_id AND step = task_type AND by_qa)
            AS already_checked,
        is_open IS NOT TRUE OR (completed <= DATE '2026-09-17') IS TRUE AS not_live
    FROM qa_tasks LEFT JOIN placed_contracts ON placed_contracts.contract_id = opportunity_id
    WHERE status IN ('Not Started', 'In Progress') AND task_type IN ('Compaction', 'Screed', 'Prior Paint')
)
SELECT *, NOT already_checked AND NOT not_live AS is_actionable FROM tasks
