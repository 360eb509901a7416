-- uses: unit_month_targets
WITH newest AS (
    SELECT DISTINCT ON (country, unit) country, unit,
        if(country = 'Rwanda', ifnull(district, 'Unknown'), NULL) AS district,
        if(country = 'Rwanda', ifnull(manager, 'Unassigned'), NULL) AS manager
    FROM unit_month_targets
    ORDER BY month DESC
),
votes AS (
    SELECT DISTINCT ON (unit_name) country, unit_name AS unit,
        (region = 'East Rwanda')::INT - (region = 'South Rwanda')::INT AS eastward
    FROM unit_targets
    WHERE country = 'Rwanda' AND region IS NOT NULL AND target_date IS NOT NULL
    ORDER BY target_date DESC, region DESC
)
SELECT newest.*,
    CASE
        WHEN country <> 'Rwanda' THEN NULL
        WHEN sum(eastward) OVER (PARTITION BY manager) < 0 THEN 'South and West'
        ELSE 'East and North'
    END AS region
FROM newest LEFT JOIN votes USING (country, unit)
