-- uses: budget_figures
SELECT country, month, metric, figure::DOUBLE AS target_value
FROM budget_figures
WHERE branch IS NULL AND year(month) = 2026
    AND metric IN ('sqme', 'revenue', 'cogs', 'district_expense', 'country_expense')
