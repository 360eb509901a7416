-- uses: period_spine period_weeks calendar_days place_hierarchy counted_contracts stocked_jobs labour countries
WITH both_sets AS (SELECT unnest(['scorecard', 'planning']) AS rules),
sightings (rules, country, unit, person, seen, day, pay) AS (
    SELECT rules, country, unit, mason_id, kind, day, pay FROM labour, both_sets
    UNION ALL SELECT rules, country, unit, cso_id, 'sale', signed, NULL FROM counted_contracts WHERE signed <= last_day
    UNION ALL SELECT rules, country, unit, cso_id, 'sale', collected, NULL FROM counted_contracts
    WHERE collected <= last_day
    UNION ALL SELECT rules, country, unit, mason_id, 'build', completed, NULL FROM counted_contracts
    WHERE completed <= last_day
    UNION ALL SELECT rules, country, unit, mason_id, 'site', week_end, NULL FROM stocked_jobs WHERE is_onsite
    UNION ALL SELECT rules, country, unit, NULL, 'queue', week_end, NULL FROM stocked_jobs WHERE is_backlog
),
spread AS (
    SELECT sightings.*, level, name, period_weeks.month, week_key,
        sum(pay) OVER (PARTITION BY rules, country, level, name, period_weeks.month, week_key, person) AS own_pay
    FROM sightings
    JOIN calendar_days USING (day)
    JOIN period_weeks USING (week_start)
    JOIN place_hierarchy USING (country, unit)
)
SELECT rules, country, level, name, month, week_key,
    count(DISTINCT person) FILTER (seen = 'sale') AS csos_active,
    count(DISTINCT person) FILTER (seen = 'build') AS masons_built,
    count(DISTINCT person) FILTER (seen = 'work') AS masons_on_timesheet,
    count(DISTINCT person) FILTER (seen = 'pay') AS masons_paid,
    ifnull(sum(pay), 0)::DOUBLE AS mason_earnings,
    count(DISTINCT person) FILTER (own_pay >= bar * wednesdays) AS masons_productive,
    count(DISTINCT person) FILTER (seen = 'site' AND day = period_end) AS masons_onsite,
    count(DISTINCT person) FILTER (seen = 'site' AND day = period_end
        OR seen = 'work') - masons_on_timesheet AS masons_assigned,
    masons_on_timesheet + masons_assigned AS masons_total,
    count(*) FILTER (seen = 'queue' AND day = period_end) AS collected_not_built
FROM (FROM period_spine JOIN countries USING (country), both_sets)
LEFT JOIN spread USING (rules, country, level, name, month, week_key)
GROUP BY rules, country, level, name, month, week_key
