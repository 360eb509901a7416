-- uses: countries completed_value_daily placed_contracts known_units branch_postings scorecard_flows period_spine
WITH live AS (
    SELECT country, date_trunc('month', completed_date) AS month, sum(completed_value) AS completed_value
    FROM completed_value_daily
    GROUP BY ALL
),
left_out AS (
    SELECT country, date_trunc('month', completed) AS month,
        sum(value) FILTER (completed > DATE '2026-09-17') AS future_value,
        sum(value) FILTER (completed <= DATE '2026-09-17' AND product = 'House') AS house_value,
        sum(value) FILTER (completed <= DATE '2026-09-17' AND product <> 'House' AND NOT is_master) AS not_master_value,
        sum(value) FILTER (completed <= DATE '2026-09-17' AND product <> 'House' AND is_master
            AND known_units.unit IS NULL)
            AS unplaced_value
    FROM placed_contracts LEFT JOIN known_units USING (country, unit)
    WHERE is_open AND NOT is_contractor
    GROUP BY ALL
),
scored AS (
    SELECT country, month, revenue AS scorecard_revenue FROM scorecard_flows NATURAL JOIN period_spine
    WHERE level = 'country' AND is_whole_month
),
booked AS (SELECT country, month, sum(revenue) AS booked_income FROM branch_postings GROUP BY ALL)
SELECT country, month, coalesce(COLUMNS('_(value|revenue|income)$'), 0)::DOUBLE
FROM (SELECT country, make_date(2026, n, 1) AS month FROM countries, range(1, 10) AS months (n))
NATURAL LEFT JOIN live NATURAL LEFT JOIN left_out NATURAL LEFT JOIN scored NATURAL LEFT JOIN booked
