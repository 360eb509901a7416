-- uses: placed_contracts unit_month_targets
WITH activity AS (
    SELECT territory, completed AS day, contract_id,
        if(product_text NOT ILIKE '%floor%', 0.333 * area, area) AS weighted
    FROM placed_contracts
    WHERE is_open AND is_job AND country = 'Rwanda' AND territory IS NOT NULL
    UNION ALL BY NAME
    SELECT trim(territory, ' ') AS territory, end_date AS day, mason_id, sqm::DECIMAL(20, 4) AS sqm
    FROM timesheets
    WHERE country = 'Rwanda' AND mason_id IS NOT NULL AND (is_deleted OR fivetran_deleted) IS NOT TRUE
        AND trim(territory, ' ') <> ''
),
months AS (
    SELECT territory, date_trunc('month', day)::DATE AS month, count(contract_id) AS builds_completed,
        round(ifnull(sum(weighted), 0))::DOUBLE AS sqme_built, count(DISTINCT mason_id) AS masons_active,
        round(ifnull(sum(sqm), 0))::DOUBLE AS mason_sqm
    FROM activity
    WHERE day < DATE '2026-10-01'
    GROUP BY ALL
)
SELECT months.*, unit IS NOT NULL AS has_targets, build_target, min_productive_masons AS min_masons,
    min_masons - masons_active AS masons_short, builds_completed / nullif(build_target, 0) AS pct_of_build_target,
    builds_completed / nullif(masons_active, 0) AS builds_per_mason,
    builds_per_mason / nullif(min_build_productivity, 0) AS pct_build_productivity
FROM months
LEFT JOIN unit_month_targets AS goal ON country = 'Rwanda' AND unit = territory AND goal.month = months.month
