-- uses: budget_figures
SELECT country, month, greatest_entry AS rate_per_usd FROM budget_figures
WHERE branch IS NULL AND metric = 'rate_per_usd'
