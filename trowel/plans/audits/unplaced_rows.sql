-- uses: placed_contracts placed_timesheets known_units countries
WITH taken (source, country, unit, amount) AS (
    SELECT 'contracts', country, unit, value FROM placed_contracts WHERE is_master
    UNION ALL
    SELECT 'timesheets', country, unit, amount FROM placed_timesheets WHERE NOT fivetran_deleted
)
SELECT source, taken.country,
    CASE
        WHEN countries.country IS NULL THEN 'no country'
        WHEN taken.unit IS NULL THEN 'no unit'
        WHEN known_units.unit IS NULL THEN 'unit without targets'
        ELSE 'placed'
    END AS reason,
    count(*) AS row_count, sum(amount)::DOUBLE AS amount
FROM taken LEFT JOIN countries USING (country) LEFT JOIN known_units USING (country, unit)
GROUP BY ALL
