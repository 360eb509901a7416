-- uses: branch_postings built_area budget_figures exchange_rates
WITH posted AS (
    SELECT country, month, sum(COLUMNS(* EXCLUDE (country, branch, month)))::DOUBLE,
        sum(revenue - cogs - district_expense)::DOUBLE AS burn_branch,
        sum(revenue - (cogs + district_expense + country_expense))::DOUBLE AS burn_country,
        sum(revenue - (cogs + district_expense + country_expense + global_expense))::DOUBLE AS burn_company
    FROM branch_postings
    GROUP BY ALL
),
built AS (SELECT country, period_start AS month, sum(sqme_built) AS sqme_built FROM built_area WHERE grain = 'month'
    GROUP BY ALL),
planned AS (
    SELECT country, month, sum(figure)::DOUBLE AS sqme_target FROM budget_figures
    WHERE metric = 'sqme' AND branch IS NOT NULL
    GROUP BY ALL
)
SELECT country, month, strftime(month, '%Y-%m (%b)') AS month_label, (cogs <> 0)::BIGINT AS books_closed,
    revenue, cogs, district_expense, country_expense, global_expense, other_income, sqme_built, sqme_target,
    rate_per_usd,
    COLUMNS('^burn_'), COLUMNS('^burn_(.*)') / nullif(sqme_built, 0) AS "cts_\1",
    COLUMNS('^burn_(co.*)') / nullif(rate_per_usd, 0) AS "burn_\1_usd",
    COLUMNS('^burn_(co.*)') / nullif(sqme_built, 0) / nullif(rate_per_usd, 0) AS "cts_\1_usd"
FROM posted NATURAL LEFT JOIN built NATURAL LEFT JOIN planned NATURAL LEFT JOIN exchange_rates
