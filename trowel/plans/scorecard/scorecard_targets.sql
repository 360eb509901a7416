-- uses: period_spine period_weeks place_hierarchy unit_period_targets budget_figures countries
WITH operating AS (
    SELECT country, level, name, month, week_key, count(*) AS units, sum(builds) AS builds, sum(area) AS area,
        sum(masons) AS masons, sum(establishment) AS sellers
    FROM unit_period_targets JOIN place_hierarchy USING (country, unit) JOIN countries USING (country)
    GROUP BY ALL
),
money AS (
    SELECT place.country, level, name, period_weeks.month, week_key, sum(figure)::DOUBLE / 4 AS revenue_target
    FROM (SELECT DISTINCT country, level, name FROM place_hierarchy) AS place
    JOIN budget_figures AS budget ON budget.country = place.country AND metric = 'revenue'
        AND (level = 'country' AND branch IS NOT NULL OR level IN ('district', 'branch') AND branch = name)
    JOIN period_weeks ON week_month = budget.month
    GROUP BY ALL
)
SELECT country, level, name, month, week_key, units IS NOT NULL AS has_targets, ifnull(units, 0) AS n_targeted,
    builds::DOUBLE AS build_target, area::DOUBLE AS sqme_target, (1.3 * builds)::DOUBLE AS sales_target,
    (1.3 * area)::DOUBLE AS sqme_sales_target, masons AS min_masons, sellers::DOUBLE AS min_csos, revenue_target
FROM period_spine NATURAL LEFT JOIN operating NATURAL LEFT JOIN money
