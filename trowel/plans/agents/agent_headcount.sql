-- uses: placed_contracts
WITH seen AS (
    SELECT cso_id, district, signed, collected, unnest(['territory', 'district', 'country']) AS level,
        unnest([territory, district, country]) AS name,
        cso_id IN (SELECT id FROM people WHERE employee_status_c = 'Active') AS current_staff
    FROM placed_contracts
    WHERE is_open AND is_job AND country = 'Rwanda' AND cso_id IS NOT NULL AND (is_scored OR product = 'Paint')
)
SELECT level, name, date_trunc('month', day)::DATE AS month, current_staff,
    min(district) FILTER (level = 'territory') AS parent, count(DISTINCT cso_id) AS csos
FROM seen, unnest([signed, collected]) AS days (day)
WHERE day < DATE '2026-10-01' AND name IS NOT NULL
GROUP BY ALL
