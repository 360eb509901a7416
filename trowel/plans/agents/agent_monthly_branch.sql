-- uses: branch_sales agent_tenure sales_branch_targets countries
WITH actuals AS (
    SELECT cso_id, month, min(own_country) AS country,
        ifnull(first(sales_branch ORDER BY votes DESC, sales_branch), 'Unassigned') AS branch,
        count(*) FILTER (is_job AND sold = 'scored') AS contracts_sold,
        count(*) FILTER (is_job AND paid = 'scored') AS contracts_collected,
        sum(if(sold = 'scored', sqme, 0))::DOUBLE AS sqme_sold,
        sum(if(paid = 'scored', sqme, 0))::DOUBLE AS sqme_collected,
        count(*) FILTER (is_job AND sold = 'paint') AS paint_sold, count(*) FILTER (is_job AND sold = 'gift') AS donated
    FROM branch_sales
    GROUP BY cso_id, month
)
SELECT agent_tenure.* EXCLUDE (days_available), actuals.* EXCLUDE (cso_id, month),
    1.3 * sqme_target * tenure_ratio / establishment AS min_sales_sqme,
    sqme_target * tenure_ratio / establishment AS min_coll_sqme,
    sqme_sold / nullif(min_sales_sqme, 0) AS pct_sales_sqme_productivity,
    sqme_collected / nullif(min_coll_sqme, 0) AS pct_coll_sqme_productivity
FROM actuals NATURAL JOIN agent_tenure NATURAL JOIN countries NATURAL LEFT JOIN sales_branch_targets
