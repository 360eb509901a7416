-- uses: budget_figures exchange_rates
SELECT country, if(branch IS NULL, 'country', 'branch') AS layer, month,
    sum(figure * CASE metric WHEN 'revenue' THEN 1 WHEN 'sqme' THEN 0 ELSE -1 END)::DOUBLE AS burn_budget,
    sum(figure * (metric = 'sqme')::INT)::DOUBLE AS sqme_budget, burn_budget / nullif(sqme_budget, 0) AS cts_budget,
    abs(cts_budget) / nullif(rate_per_usd, 0) AS cts_budget_usd
FROM budget_figures NATURAL LEFT JOIN exchange_rates
WHERE metric IN ('sqme', 'revenue', 'cogs', 'district_expense') OR metric = 'country_expense' AND branch IS NULL
GROUP BY country, layer, month, rate_per_usd
