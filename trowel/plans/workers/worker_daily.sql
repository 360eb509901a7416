-- uses: labour
SELECT country, unit, mason_id, day, count(*) FILTER (kind = 'work') AS work_lines,
    count(*) FILTER (kind = 'pay') AS pay_lines,
    ifnull(sum(pay), 0)::DOUBLE AS pay
FROM labour
WHERE day BETWEEN DATE '2025-03-01' AND DATE '2026-09-17'
GROUP BY ALL
