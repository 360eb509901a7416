-- uses: calendar_days
-- One row per reporting period and week in it.
WITH started AS (
    SELECT DISTINCT month AS week_month, week_no, week_start, week_end, wednesdays
    FROM calendar_days
    WHERE week_start BETWEEN DATE '2026-01-01' AND DATE '2026-09-17'
),
week_keys AS (
    SELECT string_agg(digit, '' ORDER BY digit) AS week_key, max(digit) AS last_digit
    FROM range(1, 16) AS choices (bits), range(1, 5) AS digits (digit)
    WHERE (bits >> (digit - 1)) % 2 = 1
    GROUP BY bits
)
SELECT week_month AS month, week_key, one.*
FROM started AS one, week_keys
WHERE contains(week_key, week_no::VARCHAR)
    AND EXISTS (FROM started WHERE week_month = one.week_month AND week_no = last_digit)
UNION ALL
SELECT date_trunc('quarter', week_month)::DATE, 'Q', * FROM started
