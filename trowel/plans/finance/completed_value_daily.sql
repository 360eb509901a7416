-- uses: placed_contracts
SELECT country, branch, if(country = 'Rwanda', territory, NULL) AS territory, cso_id, mason_id, product,
    completed AS completed_date, seller.name AS cso_name, builder.name AS mason_name, count(*) AS contracts,
    count(*) FILTER (is_job) AS jobs, sum(value)::DOUBLE AS completed_value
FROM placed_contracts LEFT JOIN people AS seller ON seller.id = cso_id
    LEFT JOIN people AS builder ON builder.id = mason_id
WHERE is_open AND in_operation AND NOT is_contractor AND completed IS NOT NULL
GROUP BY ALL
