-- uses: branch_financials
WITH branches AS (
    SELECT country, branch, map_from_entries(list((month(month), abs(burn_usd) / nullif(sqme_built, 0)))) AS costs,
        abs(sum(burn_usd)) / nullif(sum(sqme_built), 0) AS ytd_cts,
        abs(sum(burn_target_usd)) / nullif(sum(sqme_target), 0) AS ytd_target
    FROM branch_financials
    WHERE year(month) = 2026 AND books_closed = 1 AND burn_usd IS NOT NULL
    GROUP BY ALL
)
SELECT country, branch, row_number() OVER (PARTITION BY country ORDER BY ytd_cts DESC NULLS LAST, branch) AS position,
    costs[1] AS m01, costs[2] AS m02, costs[3] AS m03, costs[4] AS m04, costs[5] AS m05, costs[6] AS m06,
    costs[7] AS m07,
    costs[8] AS m08, costs[9] AS m09, ytd_cts, ytd_target
FROM branches
