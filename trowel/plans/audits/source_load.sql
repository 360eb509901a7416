WITH all_rows AS (
    SELECT 'contracts' AS source, *, count(*) AS copies FROM contracts GROUP BY ALL
    UNION ALL BY NAME SELECT 'contract_changes' AS source, *, count(*) AS copies FROM contract_changes GROUP BY ALL
    UNION ALL BY NAME SELECT 'locations' AS source, *, count(*) AS copies FROM locations GROUP BY ALL
    UNION ALL BY NAME SELECT 'people' AS source, *, count(*) AS copies FROM people GROUP BY ALL
    UNION ALL BY NAME SELECT 'payment_plans' AS source, *, count(*) AS copies FROM payment_plans GROUP BY ALL
    UNION ALL BY NAME SELECT 'instalments' AS source, *, count(*) AS copies FROM instalments GROUP BY ALL
    UNION ALL BY NAME SELECT 'timesheets' AS source, *, count(*) AS copies FROM timesheets GROUP BY ALL
    UNION ALL BY NAME SELECT 'inspections' AS source, *, count(*) AS copies FROM inspections GROUP BY ALL
    UNION ALL BY NAME SELECT 'qa_tasks' AS source, *, count(*) AS copies FROM qa_tasks GROUP BY ALL
    UNION ALL BY NAME SELECT 'unit_targets' AS source, *, count(*) AS copies FROM unit_targets GROUP BY ALL
    UNION ALL BY NAME SELECT 'budget_plans' AS source, *, count(*) AS copies FROM budget_plans GROUP BY ALL
    UNION ALL BY NAME SELECT 'ledger_lines' AS source, *, count(*) AS copies FROM ledger_lines GROUP BY ALL
)
SELECT table_name, ifnull(sum(copies), 0)::BIGINT AS row_count, row_count - count(source) AS repeated_rows,
    sum(if(_fivetran_deleted OR fivetran_deleted OR is_deleted, copies, 0))::BIGINT AS deleted_rows,
    max(synced_at)::DATE AS last_synced
FROM unnest([
    'contracts', 'contract_changes', 'locations', 'people', 'payment_plans', 'instalments', 'timesheets', 'inspections',
    'qa_tasks', 'unit_targets', 'budget_plans', 'ledger_lines'
]) AS sources (table_name)
LEFT JOIN all_rows ON source = table_name
GROUP BY table_name
