-- uses: spot_checks
SELECT country, branch, count(*) AS spot_checks, count(*) FILTER (agreed) AS matched, avg(agreed::INT) AS match_rate
FROM spot_checks
GROUP BY ALL
