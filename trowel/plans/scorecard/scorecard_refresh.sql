-- uses: scorecard_flows period_spine
SELECT country, month, if(month >= DATE '2026-07-01', 'refreshed', 'skipped') AS outcome, count(*) AS stored_rows,
    max(contracts_built) FILTER (level = 'country' AND is_whole_month) AS contracts_built,
    max(revenue) FILTER (level = 'country' AND is_whole_month) AS revenue
FROM scorecard_flows NATURAL JOIN period_spine
GROUP BY ALL
