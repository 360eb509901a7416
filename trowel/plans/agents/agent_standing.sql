-- uses: agent_monthly_territory
WITH recent AS (
    SELECT *, date_diff('month', month, DATE '2026-09-01') AS back FROM agent_monthly_territory
    WHERE month >= DATE '2026-04-01'
),
histories AS (
    SELECT cso_id, first(territory ORDER BY back) FILTER (month IS NOT NULL) AS territory,
        list(if(month IS NULL, 0, pct_sales_productivity) ORDER BY back) AS scores,
        count(*) FILTER (round(pct_sales_productivity, 12) >= 1) AS months_at_target,
        count(*) FILTER (back = 0 AND contracts_sold > 0) = 0 AS no_sales
    FROM (SELECT DISTINCT cso_id, n AS back FROM recent, range(6) AS months (n)) LEFT JOIN recent USING (cso_id, back)
    GROUP BY ALL
),
merits AS (SELECT *, list_transform(scores, lambda score: round(score, 12)) AS merit FROM histories)
SELECT cso_id, territory, scores[1] AS score, scores[2] AS score_1, scores[3] AS score_2, scores[4] AS score_3,
    scores[5] AS score_4, months_at_target, no_sales,
    if(territory IS NULL OR score IS NULL, NULL, 1 + (
        SELECT count(*) FROM merits AS rival WHERE rival.territory = own.territory AND rival.merit[1] > own.merit[1]
    )) AS territory_rank,
    ['Needs support', 'Below average', 'Above average', 'Top performer'][
        1 + (merit[1] >= 0.8)::INT + (merit[1] >= 1)::INT + (merit[1] >= 1.2)::INT
    ] AS standing,
    (merit[1] < merit[2] AND merit[2] < merit[3]) IS TRUE AS is_declining
FROM merits AS own
