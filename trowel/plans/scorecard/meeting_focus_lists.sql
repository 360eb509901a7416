-- uses: period_scorecard
WITH this_month AS (FROM period_scorecard WHERE is_whole_month AND month = DATE '2026-09-01'),
entries (list_name, country, name, score) AS (
    SELECT 'sales', country, name, (pct_of_sales_target + pct_of_coll_target) / 2 FROM this_month
    WHERE level = 'territory'
    UNION ALL
    SELECT 'builds ' || region, country, name, pct_of_sqme_target FROM this_month WHERE level = 'territory'
    UNION ALL
    SELECT 'productivity', country, name, list_min([pct_build_productivity, pct_sales_productivity])
    FROM this_month WHERE level IN ('district', 'branch')
)
SELECT list_name, country,
    row_number() OVER (PARTITION BY list_name, country ORDER BY round(score, 12), name) AS position,
    name, score
FROM entries
WHERE score IS NOT NULL
QUALIFY position <= 5
