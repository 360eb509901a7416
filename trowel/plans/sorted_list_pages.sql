-- uses: quality_visits qa_task_list worker_roster
WITH numbered AS (
    SELECT 'visits' AS list_name, country, inspection_id AS row_id,
        row_number() OVER (PARTITION BY country ORDER BY visit_date DESC NULLS LAST, inspection_id) AS position
    FROM quality_visits
    UNION ALL
    SELECT 'tasks', country, task_id, row_number() OVER (PARTITION BY country ORDER BY customer_name NULLS LAST, task_id)
    FROM qa_task_list
    UNION ALL
    SELECT 'masons', country, mason_id,
        row_number() OVER (PARTITION BY country ORDER BY round(pct_qa_pass, 12) DESC NULLS LAST, mason_id)
    FROM worker_roster
)
SELECT own.*, (own.position + 49) // 50 AS page, closing.row_id AS after_id
FROM numbered AS own
LEFT JOIN numbered AS closing
    ON closing.list_name = own.list_name AND closing.country IS NOT DISTINCT FROM own.country
    AND closing.position = (own.position - 1) // 50 * 50
