-- uses: placed_contracts known_units
-- The contracts that count under the scorecard's rules, and again under the older planning rules.
WITH placed AS (FROM placed_contracts SEMI JOIN known_units USING (country, unit)
    WHERE is_master AND product <> 'House')
SELECT 'scorecard' AS rules, DATE '2026-09-17' AS last_day, if(is_scored, sqme, 0) AS counted_sqme, *
FROM placed WHERE NOT is_contractor
UNION ALL
SELECT 'planning', DATE '2026-09-21', sqme, * REPLACE (if(product = 'Floor', d50, d100) AS collected)
FROM placed WHERE is_job
