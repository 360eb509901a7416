SELECT country, if(unit_name LIKE '%Branch', rtrim(left(unit_name, -6), ' '), unit_name) AS branch,
    date_trunc('month', target_date)::DATE AS month, max(build_target) AS build_target, max(sqme_target) AS sqme_target
FROM unit_targets
WHERE country IN ('Uganda', 'Kenya') AND unit_name IS NOT NULL AND target_date IS NOT NULL
GROUP BY ALL
