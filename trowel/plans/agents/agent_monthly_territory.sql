-- uses: placed_contracts agent_tenure unit_month_targets
WITH sales AS (
    SELECT cso_id, territory, is_job, round(sqme, 1) AS sqme, date_trunc('month', signed) AS sold_in,
        date_trunc('month', collected) AS paid_in
    FROM placed_contracts
    WHERE is_open AND country = 'Rwanda' AND (is_scored OR product = 'Paint')
),
monthly AS (
    SELECT sales.*, month, count(territory) OVER (PARTITION BY cso_id, month, territory) AS votes
    FROM sales JOIN agent_tenure USING (cso_id)
    WHERE month IN (sold_in, paid_in)
),
homes AS (
    SELECT DISTINCT ON (cso_id) cso_id, territory AS home_territory FROM sales
    GROUP BY cso_id, territory
    ORDER BY count(territory) DESC, territory
),
goals AS (SELECT unit AS territory, month AS target_month, build_target, sqme_target FROM unit_month_targets
    WHERE country = 'Rwanda'),
actuals AS (
    SELECT cso_id, month, first(territory ORDER BY votes DESC, territory) AS territory,
        count(*) FILTER (is_job AND sold_in = month) AS contracts_sold,
        count(*) FILTER (is_job AND paid_in = month) AS contracts_collected,
        sum(if(sold_in = month, sqme, 0))::DOUBLE AS sqme_sold,
        sum(if(paid_in = month, sqme, 0))::DOUBLE AS sqme_collected,
        ifnull((SELECT min(target_month) FROM goals WHERE date_diff('month', month, target_month) IN (0, 1)),
            month) AS target_month
    FROM monthly
    GROUP BY cso_id, month
)
SELECT cso_id, month, cso_name, tenure_ratio, is_part_month, is_new_cso, is_active_staff, is_unverified_staff,
    territory, home_territory, (territory <> home_territory) IS TRUE AS is_away_from_home,
    contracts_sold, contracts_collected, sqme_sold, sqme_collected, target_month,
    1.3 * build_target * tenure_ratio / 5 AS min_sales_contracts, build_target * tenure_ratio / 5 AS min_coll_contracts,
    1.3 * sqme_target * tenure_ratio / 5 AS min_sales_sqme, sqme_target * tenure_ratio / 5 AS min_coll_sqme,
    contracts_sold / nullif(min_sales_contracts, 0) AS pct_sales_productivity,
    contracts_collected / nullif(min_coll_contracts, 0) AS pct_coll_productivity,
    sqme_sold / nullif(min_sales_sqme, 0) AS pct_sales_sqme_productivity,
    sqme_collected / nullif(min_coll_sqme, 0) AS pct_coll_sqme_productivity
FROM actuals NATURAL JOIN agent_tenure NATURAL JOIN homes NATURAL LEFT JOIN goals
