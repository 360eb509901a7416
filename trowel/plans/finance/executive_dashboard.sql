-- uses: countries company_kpi_monthly worker_earnings_monthly country_financials budget_cost_to_serve
SELECT country, month, unnest(['sqme_built', 'mason_earnings', 'cost_to_serve_usd']) AS metric,
    unnest([area.sqme_built, avg_pay, abs(cts_country_usd)]) AS actual,
    unnest([area.sqme_target, 4 * bar, cts_budget_usd]) AS budget, month = DATE '2026-09-01' AS is_current_month
FROM (SELECT country, bar, make_date(2026, n, 1) AS month FROM countries, range(1, 10) AS months (n))
LEFT JOIN company_kpi_monthly AS area USING (country, month)
LEFT JOIN worker_earnings_monthly USING (country, month)
LEFT JOIN (FROM country_financials WHERE books_closed = 1) USING (country, month)
LEFT JOIN (FROM budget_cost_to_serve WHERE layer = 'country') USING (country, month)
