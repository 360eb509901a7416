SELECT id, opportunity_name_c AS contract_id, date_c, created_date, type_c, evaluator_c, decision_c,
    (decision_c = 'Pass') IS TRUE AS passed,
    nullif(regexp_extract(record_type, '^(Compaction|Screed|Prior Paint)'), '') AS step,
    regexp_matches(type_c, 'quality|qa|auditor', 'i') AND type_c NOT ILIKE '%r&d%' AS by_qa
FROM inspections
WHERE _fivetran_deleted IS FALSE AND is_deleted IS NOT TRUE AND date_c <= DATE '2026-09-17'
