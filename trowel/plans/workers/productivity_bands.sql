-- uses: worker_weekly
SELECT country, week_start, count(*) AS mason_weeks, count(*) FILTER (pct_of_threshold >= 1) AS green,
    count(*) FILTER (pct_of_threshold >= 0.8) - green AS amber, mason_weeks - green - amber AS red,
    green / mason_weeks AS share_productive, median(earnings) AS median_earnings
FROM worker_weekly
WHERE level <> 'district'
GROUP BY country, week_start
