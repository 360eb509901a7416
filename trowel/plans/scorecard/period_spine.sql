-- uses: place_hierarchy known_units period_weeks
WITH periods AS (
    SELECT month, week_key, count(*) AS n_weeks, min(week_start) AS period_start, max(week_end) AS period_end,
        sum(wednesdays)::BIGINT AS wednesdays, period_end < DATE '2026-09-17' AS is_complete,
        week_key = if(month = DATE '2026-09-01', '123', '1234') AS is_whole_month,
        if(week_key = 'Q',
            format('Q{} {}', quarter(month), year(month)),
            if(is_whole_month, '', regexp_replace(week_key, '(.)', '+W\1', 'g')[2:] || ' of ') || strftime(month,
                '%B %Y')
        ) AS period_label
    FROM period_weeks
    GROUP BY month, week_key
),
places AS (
    SELECT country, level, name, min(district) FILTER (level = 'territory') AS parent,
        min(manager) FILTER (level = 'territory') AS manager,
        min(known_units.region) FILTER (level <> 'country') AS region, n_units
    FROM place_hierarchy JOIN known_units USING (country, unit)
    GROUP BY ALL
)
SELECT country, level, name, month, week_key, parent, manager, region, n_units, periods.* EXCLUDE (month, week_key)
FROM places, periods
