-- uses: placed_contracts customer_journey visits
WITH houses AS (
    SELECT *, if(track = 'wall', ['Prior Paint'], ['Compaction', 'Screed']) AS needed,
        ifnull((SELECT list(step) FROM visits WHERE visits.contract_id = house.contract_id AND passed), []) AS cleared
    FROM customer_journey AS house
        NATURAL JOIN (SELECT contract_id, unit, mason_id FROM placed_contracts WHERE in_operation)
    WHERE stage_code BETWEEN 'F' AND 'J' AND unit IS NOT NULL
)
SELECT contract_id, country, unit, mason_id, customer_name,
    ifnull(replace(lower(list_filter(needed, lambda step: NOT list_contains(cleared, step))[1]), ' ', '_'),
        'delivery') AS awaited,
    started, days_in_stage
FROM houses
