-- uses: waiting_houses
SELECT country, unit, count(*) FILTER (awaited = 'compaction') AS compaction,
    count(*) FILTER (awaited = 'screed') AS screed,
    count(*) FILTER (awaited = 'prior_paint') AS prior_paint, count(*) FILTER (awaited = 'delivery') AS delivery,
    count(*) AS started
FROM waiting_houses
GROUP BY ALL
