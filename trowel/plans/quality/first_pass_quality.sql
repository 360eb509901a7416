-- uses: visits
SELECT contract_id, min(date_c) AS qa_date, count(*) AS steps_checked, bool_and(passed) AS qa_passed
FROM (
    SELECT DISTINCT ON (contract_id, step) * FROM visits
    WHERE by_qa AND step IS NOT NULL AND contract_id IS NOT NULL AND date_c >= DATE '2025-07-01'
    ORDER BY date_c, created_date NULLS FIRST, id
)
GROUP BY ALL
