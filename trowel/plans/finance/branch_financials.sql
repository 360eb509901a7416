-- uses: branch_postings built_area budget_figures exchange_rates country_financials
WITH planned AS (
    SELECT country, branch, month,
        sum(figure * (metric = 'revenue')::INT) AS revenue_target, sum(figure * (metric = 'cogs')::INT) AS cogs_target,
        sum(figure * (metric = 'district_expense')::INT) AS district_expense_target,
        sum(figure * (metric = 'sqme')::INT) AS sqme_target
    FROM budget_figures
    WHERE branch IS NOT NULL AND metric IN ('revenue', 'cogs', 'district_expense', 'sqme')
    GROUP BY ALL
)
SELECT country, branch, month, ifnull(books_closed, 0) AS books_closed,
    coalesce(COLUMNS('^(revenue|cogs|district_expense|other_income)$'), 0)::DOUBLE, COLUMNS('_target$')::DOUBLE,
    sqme_built, rate_per_usd, ifnull(revenue - (cogs + district_expense), 0)::DOUBLE AS burn,
    (revenue_target - (cogs_target + district_expense_target))::DOUBLE AS burn_target,
    burn / nullif(sqme_built, 0) AS cost_to_serve, burn_target / nullif(sqme_target, 0) AS cost_to_serve_target,
    burn / nullif(rate_per_usd, 0) AS burn_usd, burn_target / nullif(rate_per_usd, 0) AS burn_target_usd
FROM (FROM branch_postings NATURAL FULL JOIN planned)
NATURAL LEFT JOIN (SELECT country, branch, period_start AS month, sqme_built FROM built_area WHERE grain = 'month')
NATURAL LEFT JOIN (SELECT country, month, books_closed FROM country_financials)
NATURAL LEFT JOIN exchange_rates
WHERE month <= DATE '2026-09-01' AND branch IN (SELECT branch FROM planned)
