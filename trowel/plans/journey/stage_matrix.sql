-- uses: customer_journey
WITH cells AS (
    SELECT country, ifnull(if(country = 'Rwanda', territory, branch), 'Unassigned') AS place, app_bucket,
        unnest(['contracts', 'sqme']) AS measure, unnest([1, sqme])::DECIMAL(20, 1) AS size
    FROM customer_journey
    WHERE country IN ('Rwanda', 'Uganda', 'Kenya') AND app_bucket IS NOT NULL
)
SELECT country, place, measure, grouping(place) = 1 AS is_total,
    sum(if(app_bucket = 1, size, 0))::DOUBLE AS bucket_1, sum(if(app_bucket = 2, size, 0))::DOUBLE AS bucket_2,
    sum(if(app_bucket = 3, size, 0))::DOUBLE AS bucket_3, sum(if(app_bucket = 4, size, 0))::DOUBLE AS bucket_4,
    sum(if(app_bucket = 5, size, 0))::DOUBLE AS bucket_5, sum(if(app_bucket = 6, size, 0))::DOUBLE AS bucket_6,
    sum(if(app_bucket = 7, size, 0))::DOUBLE AS bucket_7, sum(if(app_bucket = 8, size, 0))::DOUBLE AS bucket_8,
    sum(size)::DOUBLE AS total
FROM cells
GROUP BY country, measure, ROLLUP (place)
