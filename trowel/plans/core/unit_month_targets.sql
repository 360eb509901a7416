-- uses: branch_capacity_targets
WITH merged AS (
    SELECT country, unit_name AS unit, date_trunc('month', target_date)::DATE AS month,
        max(COLUMNS(['district', 'manager', 'build_target', 'sqme_target', 'min_productive_masons',
            'min_build_productivity']))
    FROM unit_targets
    WHERE country = 'Rwanda' AND unit_name IS NOT NULL AND target_date IS NOT NULL
    GROUP BY ALL
),
shares (recipient, share) AS (VALUES ('Velmora A', 0.25), ('Velmora B', 0.5), ('Velmora C', 0.25)),
listed AS (
    FROM merged WHERE month < DATE '2026-09-01' OR unit NOT IN (SELECT recipient FROM shares)
    UNION ALL BY NAME
    SELECT country, recipient AS unit, month, max(COLUMNS(['district', 'manager', 'min_build_productivity'])),
        sum(share * COLUMNS(['build_target', 'sqme_target', 'min_productive_masons'])::DECIMAL(20, 4))::DOUBLE
    FROM merged, shares
    WHERE month >= DATE '2026-09-01' AND unit IN ('Velmora A', 'Velmora B')
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * RENAME (branch AS unit) FROM branch_capacity_targets
)
SELECT country, unit, month, district, manager, build_target, sqme_target, min_productive_masons, min_build_productivity
FROM listed
