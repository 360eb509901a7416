-- uses: known_units
SELECT country, level, name, unit, count(*) OVER (PARTITION BY country, level, name) AS n_units, region
FROM (
    SELECT *, CASE level WHEN 'district' THEN district WHEN 'manager' THEN manager
        WHEN 'country' THEN country ELSE unit END AS name
    FROM known_units,
        unnest(if(country = 'Rwanda', ['territory', 'district', 'manager', 'country'], ['branch', 'country']))
            AS levels (level)
)
