-- uses: visits placed_contracts
WITH tasks AS (
    SELECT DISTINCT qa_tasks.id, country, branch, task_type, created_on,
        EXISTS (FROM visits WHERE visits.contract_id = opportunity_id AND step = task_type AND by_qa) AS is_done,
        is_open IS NOT TRUE OR (completed <= DATE '2026-09-17') IS TRUE AS is_gone
    FROM qa_tasks LEFT JOIN placed_contracts ON contract_id = opportunity_id
    WHERE status IN ('Not Started', 'In Progress') AND task_type IN ('Compaction', 'Screed', 'Prior Paint')
)
SELECT country, branch, task_type, count(*) AS open_tasks, count(*) FILTER (is_done) AS already_checked,
    count(*) FILTER (is_gone) AS not_live, count(*) FILTER (NOT is_done AND NOT is_gone) AS actionable,
    min(created_on) AS oldest_created
FROM tasks
GROUP BY ALL
