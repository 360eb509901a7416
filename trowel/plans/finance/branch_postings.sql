SELECT country, branch, date_trunc('month', month_start)::DATE AS month,
    sum(amount * (pl_group IS NOT DISTINCT FROM 'Income')::INT) AS revenue,
    sum(amount * (pl_group IS NOT DISTINCT FROM 'Cost of Goods Sold')::INT) AS cogs,
    sum(amount * (pl_group IS NOT DISTINCT FROM 'District Overheads')::INT) AS district_expense,
    sum(amount * (pl_group IS NOT DISTINCT FROM 'Country Overheads')::INT) AS country_expense,
    sum(amount * (pl_group IS NOT DISTINCT FROM 'Global Overheads')::INT) AS global_expense,
    sum(amount * (pl_group IS NOT DISTINCT FROM 'Other Income')::INT) AS other_income
FROM (SELECT *, ifnull(amount_local, 0)::DECIMAL(20, 4) AS amount FROM ledger_lines)
WHERE month_start < DATE '2026-10-01'
GROUP BY ALL
