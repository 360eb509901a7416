-- uses: visits placed_contracts
WITH firsts AS (
    SELECT DISTINCT ON (contract_id, step, by_qa) contract_id, step, by_qa, id, date_c, decision_c, passed FROM visits
    WHERE step IS NOT NULL AND decision_c IS NOT NULL AND (by_qa OR type_c = 'Territory Lead')
    ORDER BY date_c, created_date NULLS FIRST, id
)
SELECT country, branch, staff.id AS visit_id, leads.decision_c AS lead_decision, staff.passed = leads.passed AS agreed
FROM firsts AS staff JOIN firsts AS leads USING (contract_id, step) JOIN placed_contracts USING (contract_id)
WHERE staff.by_qa AND NOT leads.by_qa AND is_live AND in_operation
