-- uses: agent_cash_daily
SELECT *, cash_week / nullif(weekly_cash_target, 0) AS pct_of_weekly_target,
    cash_month / nullif(revenue_month, 0) AS cash_to_revenue
FROM (
    SELECT country, cso_id, sum(if(day(day) = 17, cash_received, 0)) AS cash_day,
        sum(if(day(day) = 17, commission, 0)) AS commission_day, sum(if(day(day) >= 15, cash_received, 0)) AS cash_week,
        sum(cash_received) AS cash_month, sum(commission) AS commission_month, sum(revenue_completed) AS revenue_month,
        any_value(weekly_cash_target ORDER BY day DESC) AS weekly_cash_target
    FROM agent_cash_daily
    WHERE day >= DATE '2026-09-01'
    GROUP BY ALL
)
