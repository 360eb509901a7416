-- uses: placed_contracts sales_branch_targets
WITH entries AS (
    SELECT own_country AS country, ifnull(sales_branch, 'Unassigned') AS branch,
        date_trunc('month', completed)::DATE AS month, is_scored, is_job, sqme
    FROM placed_contracts
    WHERE is_open AND own_country IN ('Uganda', 'Kenya') AND (is_scored OR product = 'Paint')
    UNION ALL BY NAME
    FROM sales_branch_targets
)
SELECT country, branch, month,
    count(*) FILTER (is_scored AND is_job) AS builds, count(*) FILTER (is_scored) AS builds_all,
    round(sum(if(is_scored, sqme, 0)), 1)::DOUBLE AS builds_sqme,
    count(*) FILTER (NOT is_scored AND is_job) AS paint_builds, count(*) FILTER (NOT is_scored) AS paint_builds_all,
    round(sum(if(NOT is_scored, sqme, 0)), 1)::DOUBLE AS paint_builds_sqme,
    max(build_target) AS build_target, max(sqme_target) AS sqme_target, bool_or(is_job IS NULL) AS has_targets
FROM entries
WHERE month <= DATE '2026-09-01'
GROUP BY ALL
