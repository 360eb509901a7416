SELECT country, branch, metric, make_date(budget_year, n, 1) AS month,
    sum(by_month[n]::DECIMAL(20, 4)) AS figure, max(by_month[n]) AS greatest_entry
FROM budget_plans, range(1, 13) AS months (n)
WHERE by_month[n] IS NOT NULL
GROUP BY ALL
