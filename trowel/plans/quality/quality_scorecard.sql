-- uses: quality_visits placed_contracts
WITH placed AS (
    SELECT *, unnest(['country', 'branch', 'officer', 'territory']) AS level,
        unnest([country, branch, officer_id, territory]) AS name,
        date_trunc('month', visit_date)::DATE AS month, date_trunc('quarter', visit_date)::DATE AS quarter,
        month + least((day(visit_date) - 1) // 7, 3)::INT * 7 AS week
    FROM quality_visits JOIN (SELECT contract_id, territory FROM placed_contracts) USING (contract_id)
),
dated AS (
    FROM placed, (
        VALUES ('week', week, if(day(week) = 22, last_day(week), week + 6)), ('month', month, last_day(month)),
            ('quarter', quarter, (quarter + INTERVAL 3 MONTH)::DATE - 1),
            ('range', DATE '2026-08-08', DATE '2026-08-21')
    ) AS periods (grain, period_start, period_end)
    WHERE visit_date BETWEEN period_start AND period_end AND (level <> 'territory' OR country = 'Rwanda')
)
SELECT country, level, name, grain, period_start, period_end, count(*) AS visits,
    count(*) FILTER (outcome = 'passed') AS passed, count(*) FILTER (outcome = 'not_ready') AS not_ready,
    count(*) FILTER (outcome = 'rework') AS rework,
    passed / visits AS pass_rate, not_ready / visits AS not_ready_rate, rework / visits AS rework_rate,
    if(year(period_end) = 2026, [NULL, NULL, 0.9, 0.95][quarter(period_end)], NULL)::DOUBLE AS pass_target,
    count(is_matched) AS spot_checks, count(*) FILTER (is_matched) AS matched, avg(is_matched::INT) AS match_rate
FROM dated
GROUP BY country, level, name, grain, period_start, period_end
