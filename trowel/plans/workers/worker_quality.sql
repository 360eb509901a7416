-- uses: visits placed_contracts
WITH verdicts AS (
    SELECT contract_id, bool_and(passed) AS passed
    FROM (
        SELECT DISTINCT ON (contract_id, step) * FROM visits
        WHERE by_qa AND step IS NOT NULL AND DATE '2026-09-17' - date_c <= 270
        ORDER BY date_c, created_date NULLS FIRST, id
    )
    GROUP BY ALL
    HAVING DATE '2026-09-17' - min(date_c) <= 90
)
SELECT country, mason_id, count(*) AS qa_measured, count(*) FILTER (passed) AS qa_passed,
    qa_passed / qa_measured AS pct_qa_pass
FROM placed_contracts JOIN verdicts USING (contract_id)
WHERE is_master AND in_operation AND mason_id IS NOT NULL
GROUP BY country, mason_id
