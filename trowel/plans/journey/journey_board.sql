-- uses: journey_cards
WITH placed AS (
    SELECT 'country' AS level, country AS name, * FROM journey_cards
    UNION ALL
    SELECT 'branch', branch, * FROM journey_cards
    UNION ALL
    SELECT 'territory', territory, * FROM journey_cards WHERE country = 'Rwanda'
)
SELECT country, level, name, card, count(*) AS contracts, sum(sqme::DECIMAL(20, 1))::DOUBLE AS sqme,
    sum(outstanding_amount::DECIMAL(20, 4))::DOUBLE AS owed, count(*) FILTER (is_zero_paid) AS zero_paid,
    count(*) FILTER (stage_code = 'C') AS waiting_on_materials, median(days_in_stage) AS median_days,
    count(*) FILTER (days_in_stage BETWEEN 0 AND 30) AS days_0_30,
    count(*) FILTER (days_in_stage BETWEEN 31 AND 60) AS days_31_60,
    count(*) FILTER (days_in_stage BETWEEN 61 AND 90) AS days_61_90,
    count(*) FILTER (days_in_stage > 90) AS days_over_90,
    count(*) - count(days_in_stage) AS days_unknown
FROM placed
GROUP BY ALL
