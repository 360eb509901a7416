-- uses: visits placed_contracts spot_checks
SELECT visits.id AS inspection_id, contract_id, house.country, house.branch, unit, customer_name,
    visits.date_c AS visit_date, inspections.record_type AS form, step,
    visits.evaluator_c AS officer_id, (SELECT name FROM people WHERE people.id = visits.evaluator_c) AS officer_name,
    mason_id, (SELECT name FROM people WHERE people.id = mason_id) AS mason_name, visits.decision_c AS decision,
    CASE visits.decision_c WHEN 'Pass' THEN 'passed' WHEN 'Not Ready for Evaluation' THEN 'not_ready'
        ELSE 'rework' END AS outcome,
    comments_c AS comments, lead_decision, agreed AS is_matched
FROM visits
JOIN placed_contracts AS house USING (contract_id)
JOIN inspections ON inspections.id = visits.id
LEFT JOIN spot_checks ON visit_id = visits.id
WHERE by_qa AND visits.decision_c IS NOT NULL AND is_live AND in_operation
