-- uses: placed_contracts
SELECT country, branch, grain, date_trunc(grain, completed)::DATE AS period_start, sum(sqme)::DOUBLE AS sqme_built
FROM placed_contracts, unnest(['month', 'quarter', 'year']) AS grains (grain)
WHERE is_open AND is_scored AND in_operation AND NOT is_contractor AND completed <= DATE '2026-09-17'
GROUP BY ALL
