-- uses: country_financials budget_cost_to_serve
WITH closed AS (
    SELECT country, month, sqme_built, unnest(['local', 'USD']) AS currency,
        unnest([burn_country, burn_country_usd]) AS burn,
        unnest([abs(cts_budget), cts_budget_usd]) AS budget
    FROM country_financials LEFT JOIN (FROM budget_cost_to_serve WHERE layer = 'country') USING (country, month)
    WHERE year(month) = 2026 AND books_closed = 1
)
SELECT country, currency, count(*) AS closed_months, max(month) AS latest_month,
    last(abs(burn) / nullif(sqme_built, 0) ORDER BY month) AS latest_cts, last(budget ORDER BY month) AS latest_budget,
    latest_cts - latest_budget AS gap_to_budget, abs(sum(burn)) / nullif(sum(sqme_built), 0) AS ytd_cts
FROM closed
WHERE burn IS NOT NULL
GROUP BY country, currency
