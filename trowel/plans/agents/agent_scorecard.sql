-- uses: agent_monthly_territory agent_monthly_branch agent_cash_periods pending_collections
WITH monthly AS (
    SELECT *, 'Rwanda' AS country, territory AS unit, TRUE AS is_ranked, pct_sales_productivity AS mark,
        [min_sales_contracts, min_coll_contracts, pct_coll_productivity] AS standards
    FROM agent_monthly_territory
    UNION ALL BY NAME
    SELECT *, branch AS unit, pct_sales_sqme_productivity AS mark,
        [min_sales_sqme, min_coll_sqme, pct_coll_sqme_productivity] AS standards
    FROM agent_monthly_branch
),
recent AS (SELECT *, date_diff('month', month, DATE '2026-09-01') AS back FROM monthly WHERE back < 6),
histories AS (
    SELECT country, cso_id, list(if(month IS NULL, 0, mark) ORDER BY back) AS scores,
        list(if(month IS NULL, 0, round(mark, 12)) ORDER BY back) AS merit,
        count(*) FILTER (round(mark, 12) >= 1) AS months_at_target
    FROM (SELECT DISTINCT country, cso_id, n AS back FROM recent, range(6) AS months (n))
        LEFT JOIN recent USING (country, cso_id, back)
    GROUP BY ALL
),
officers AS (
    FROM (
        SELECT DISTINCT ON (country, cso_id) country, cso_id, cso_name, unit, is_active_staff, is_ranked
        FROM recent ORDER BY back
    ) JOIN histories USING (country, cso_id)
),
this_month AS (
    SELECT country, cso_id, contracts_sold, contracts_collected, sqme_sold, sqme_collected, standards
    FROM recent WHERE back = 0
)
SELECT country, cso_id, cso_name, unit, is_active_staff,
    ifnull(COLUMNS('^((contracts|sqme)_(sold|collected)|(cash|commission|revenue)_(day|week|month))$'), 0) AS '\0',
    standards[1] AS sales_standard, standards[2] AS coll_standard, standards[3] AS pct_of_coll_standard,
    scores[1] AS score, scores[2] AS score_1, scores[3] AS score_2, scores[4] AS score_3, scores[5] AS score_4,
    months_at_target,
    if(unit IS NULL OR score IS NULL OR NOT is_ranked, NULL, 1 + (
        SELECT count(*) FROM officers AS rival
        WHERE rival.country = own.country AND rival.unit = own.unit
            AND rival.is_ranked AND rival.merit[1] > own.merit[1]
    )) AS unit_rank,
    ['Needs support', 'Below average', 'Above average', 'Top performer'][
        1 + (merit[1] >= 0.8)::INT + (merit[1] >= 1)::INT + (merit[1] >= 1.2)::INT
    ] AS standing,
    (merit[1] < merit[2] AND merit[2] < merit[3]) IS TRUE AS is_declining,
    weekly_cash_target, pct_of_weekly_target, cash_to_revenue,
    ifnull(pending, 0) AS pending, ifnull(owed, 0) AS owed, ifnull(over_a_year, 0) AS over_a_year
FROM officers AS own
LEFT JOIN this_month USING (country, cso_id)
LEFT JOIN agent_cash_periods USING (country, cso_id)
LEFT JOIN pending_collections USING (country, cso_id)
