-- uses: placed_contracts received budget_figures countries
-- Every day from 2026 on, future ones included.
WITH money AS (
    SELECT contract_id, paid_on AS day, amount AS cash FROM received JOIN placed_contracts USING (contract_id)
    WHERE product <> 'House'
    UNION ALL BY NAME
    SELECT contract_id, completed AS day, value AS earned FROM placed_contracts WHERE is_master AND NOT is_contractor
    UNION ALL BY NAME
    FROM (
        SELECT contract_id, unnest([d50, d100]) AS day,
            unnest([x_50_cso_commission_rw_c, x_100_cso_commission_rw_c])::DECIMAL(20, 4) AS fee
        FROM placed_contracts
        WHERE is_master
    )
    WHERE fee > 0
),
days AS (
    SELECT country, cso_id, day,
        any_value(branch ORDER BY ifnull(cash, 0) DESC, branch) AS unit,
        any_value(territory ORDER BY ifnull(cash, 0) DESC, territory) AS territory,
        ifnull(sum(cash), 0)::DOUBLE AS cash_received, ifnull(sum(earned), 0)::DOUBLE AS revenue_completed,
        ifnull(sum(fee), 0)::DOUBLE AS commission
    FROM money JOIN placed_contracts USING (contract_id)
    WHERE in_operation AND cso_id IS NOT NULL AND year(day) >= 2026
    GROUP BY country, cso_id, day
)
SELECT days.country, cso_id, day, people.name AS cso_name, unit, territory, cash_received, revenue_completed,
    commission,
    figure::DOUBLE / establishment / 4.33 AS weekly_cash_target
FROM days
JOIN countries USING (country)
LEFT JOIN people ON people.id = cso_id
LEFT JOIN budget_figures AS budget
    ON metric = 'revenue' AND budget.country = days.country AND branch = unit AND month = date_trunc('month', day)
