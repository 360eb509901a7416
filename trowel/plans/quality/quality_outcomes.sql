-- uses: visits placed_contracts
WITH decided AS (
    SELECT country, unnest(['country', 'branch', 'officer']) AS level, unnest([country, branch, evaluator_c]) AS name,
        date_trunc('quarter', date_c)::DATE AS quarter, decision_c
    FROM visits JOIN placed_contracts USING (contract_id)
    WHERE by_qa AND decision_c IS NOT NULL AND is_live AND in_operation
)
SELECT country, level, name, quarter, count(*) AS visits, count(*) FILTER (decision_c = 'Pass') AS passed,
    count(*) FILTER (decision_c = 'Not Ready for Evaluation') AS not_ready, visits - passed - not_ready AS rework,
    passed / visits AS pass_rate, not_ready / visits AS not_ready_rate, rework / visits AS rework_rate,
    CASE quarter WHEN DATE '2026-07-01' THEN 0.9 WHEN DATE '2026-10-01' THEN 0.95 END::DOUBLE AS pass_target
FROM decided
GROUP BY country, level, name, quarter
