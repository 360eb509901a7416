-- uses: period_spine period_weeks calendar_days place_hierarchy counted_contracts cash_lines first_pass_quality
WITH dated AS (
    SELECT *, unnest(['sold', 'collected', 'built', 'checked']) AS what,
        unnest([signed, collected, completed, qa_date]) AS day
    FROM counted_contracts LEFT JOIN first_pass_quality USING (contract_id)
    UNION ALL BY NAME
    SELECT 'scorecard' AS rules, country, unit, 'cash' AS what, paid_on AS day, paid_on AS last_day, amount
    FROM cash_lines WHERE NOT is_contractor
),
spread AS (
    SELECT dated.* EXCLUDE (name), level, place_hierarchy.name, period_weeks.month, week_key,
        if(is_job, what, NULL) AS job
    FROM dated
    JOIN calendar_days USING (day)
    JOIN period_weeks USING (week_start)
    JOIN place_hierarchy USING (country, unit)
    WHERE day <= last_day
)
SELECT rules, country, level, name, month, week_key,
    count(*) FILTER (job = 'sold') AS contracts_sold,
    count(*) FILTER (job = 'collected') AS contracts_collected,
    count(*) FILTER (job = 'built') AS contracts_built,
    sum(if(what = 'sold', counted_sqme, 0))::DOUBLE AS sqme_sold,
    sum(if(what = 'collected', counted_sqme, 0))::DOUBLE AS sqme_collected,
    sum(if(what = 'built', counted_sqme, 0))::DOUBLE AS sqme_built,
    count(*) FILTER (job = 'sold' AND product = 'Paint') AS paint_sold,
    count(*) FILTER (job = 'collected' AND product = 'Paint') AS paint_collected,
    count(*) FILTER (job = 'built' AND product = 'Paint') AS paint_built,
    ifnull(sum(sqme) FILTER (what = 'sold' AND product = 'Paint'), 0)::DOUBLE AS paint_sqme_sold,
    ifnull(sum(sqme) FILTER (what = 'collected' AND product = 'Paint'), 0)::DOUBLE AS paint_sqme_collected,
    ifnull(sum(sqme) FILTER (what = 'built' AND product = 'Paint'), 0)::DOUBLE AS paint_sqme_built,
    count(collected) FILTER (job = 'sold') AS sold_then_paid,
    count(*) FILTER (job = 'collected' AND day = DATE '2026-09-17') AS collected_today,
    count(*) FILTER (job = 'built' AND product = 'Floor') AS floors_built,
    count(*) FILTER (job = 'built' AND product = 'Plaster') AS plasters_built,
    contracts_built - floors_built - plasters_built AS other_built,
    count(*) FILTER (job = 'built' AND build_on_time = 1) AS builds_on_time,
    count(*) FILTER (job = 'built' AND build_on_time = 0) AS builds_late,
    sum(if(what = 'built', value, 0))::DOUBLE AS revenue,
    ifnull(sum(amount::DECIMAL(20, 4)), 0)::DOUBLE AS cash_received,
    count(*) FILTER (job = 'checked') AS qa_measured,
    count(*) FILTER (job = 'checked' AND qa_passed) AS qa_passed
FROM (FROM period_spine, unnest(['scorecard', 'planning']) AS both_sets (rules))
LEFT JOIN spread USING (rules, country, level, name, month, week_key)
GROUP BY rules, country, level, name, month, week_key
