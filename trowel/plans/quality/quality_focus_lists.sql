-- uses: quality_scorecard
WITH entries AS (
    SELECT unnest(['pass rate', 'agreement']) AS list_name, country, name AS branch,
        unnest([visits, spot_checks]) AS checks, unnest([pass_rate, match_rate]) AS score
    FROM quality_scorecard
    WHERE level = 'branch' AND grain = 'month' AND period_start = DATE '2026-09-01'
)
SELECT list_name, country,
    row_number() OVER (PARTITION BY list_name, country ORDER BY round(score, 12), branch) AS position,
    branch, checks, score
FROM entries
WHERE branch IS NOT NULL AND score IS NOT NULL
QUALIFY position <= 5
