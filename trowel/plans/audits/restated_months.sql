-- uses: synced_contracts
WITH booked AS (
    SELECT side, version.id, locations.country_c AS country,
        date_trunc('month', date_associated_project_completed_c)::DATE AS month,
        ifnull(total_payment_amount_c, 0)::DECIMAL(20, 4) AS value
    FROM (SELECT 'old' AS side, * FROM contracts UNION ALL BY NAME SELECT 'new' AS side, *
        FROM synced_contracts) AS version
    JOIN locations ON locations.id = umudugudu_c
    WHERE NOT _fivetran_deleted AND stage_name NOT IN ('Closed Lost', 'Houses meet criteria')
        AND record_type IS DISTINCT FROM 'Contractor' AND month IS NOT NULL AND country IN ('Rwanda', 'Uganda', 'Kenya')
)
SELECT country, month, ifnull(sum(was.value), 0)::DOUBLE AS value_before,
    ifnull(sum(became.value), 0)::DOUBLE AS value_after,
    count(*) - count(was.value) AS entered, count(*) - count(became.value) AS departed,
    count(*) FILTER (was.value <> became.value) AS repriced
FROM (FROM booked WHERE side = 'old') AS was FULL JOIN (FROM booked
    WHERE side = 'new') AS became USING (id, country, month)
GROUP BY ALL
