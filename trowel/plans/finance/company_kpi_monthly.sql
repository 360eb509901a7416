-- uses: placed_contracts budget_figures
WITH entries AS (
    SELECT country, date_trunc('month', completed)::DATE AS month, product, sqme FROM placed_contracts
    WHERE is_open AND NOT is_contractor AND completed <= DATE '2026-09-17'
    UNION ALL BY NAME
    SELECT country, month, figure FROM budget_figures
    WHERE metric = 'sqme' AND branch IS NOT NULL AND month <= DATE '2026-09-01'
)
SELECT country, month, sum(if(product = 'Floor', sqme, 0))::DOUBLE AS floor_sqme,
    sum(if(product = 'Plaster', sqme, 0))::DOUBLE AS plaster_sqme,
    sum(if(product = 'Paint', sqme, 0))::DOUBLE AS paint_sqme,
    sum(if(product NOT IN ('Floor', 'Plaster', 'Paint'), sqme, 0))::DOUBLE AS other_sqme,
    sum(if(product IN ('Floor', 'Plaster'), sqme, 0))::DOUBLE AS sqme_built,
    ifnull(sum(sqme), 0)::DOUBLE AS sqme_built_all,
    sum(figure)::DOUBLE AS sqme_target, sqme_built / nullif(sqme_target, 0) AS pct_of_target
FROM entries
WHERE country IN ('Rwanda', 'Uganda', 'Kenya')
GROUP BY country, month
