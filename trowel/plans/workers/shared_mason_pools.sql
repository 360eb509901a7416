-- uses: labour known_units
WITH RECURSIVE crews AS (
    SELECT country, unit, mason_id
    FROM labour SEMI JOIN known_units USING (country, unit)
    WHERE kind = 'work' AND day BETWEEN DATE '2026-01-01' AND DATE '2026-09-17'
        AND mason_id IN (SELECT id FROM people WHERE staff_position_c = 'Mason')
    GROUP BY ALL
    HAVING count(DISTINCT id) >= 3
),
reachable (country, unit, other) AS (
    SELECT country, unit, unit FROM known_units
    UNION
    SELECT reachable.country, reachable.unit, far.unit
    FROM reachable
    JOIN crews AS near ON near.country = reachable.country AND near.unit = reachable.other
    JOIN crews AS far ON far.country = near.country AND far.mason_id = near.mason_id
)
SELECT reachable.country, reachable.unit, min(other) AS pool, count(DISTINCT other) AS pool_units,
    count(DISTINCT mason_id) AS pool_masons, count(mason_id) FILTER (other = reachable.unit) AS unit_masons
FROM reachable LEFT JOIN crews ON crews.country = reachable.country AND crews.unit = other
GROUP BY ALL
