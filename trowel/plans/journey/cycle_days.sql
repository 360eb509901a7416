-- uses: placed_contracts
SELECT country, product, leg, list(ended - began) AS days
FROM (
    SELECT country, product, unnest(['sign_to_collect', 'collect_to_build']) AS leg,
        unnest([signed, collected]) AS began, unnest([collected, completed]) AS ended
    FROM placed_contracts
    WHERE is_master AND is_job AND in_operation
)
WHERE ended BETWEEN began AND DATE '2026-09-17'
GROUP BY ALL
