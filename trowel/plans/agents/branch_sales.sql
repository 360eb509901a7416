-- uses: placed_contracts agent_tenure
-- One row per Ugandan or Kenyan contract and month in which it was sold or collected.
WITH sales AS (
    SELECT cso_id, own_country, sales_branch, is_job, product, area, value, round(sqme, 1) AS sqme,
        if(value <= 0 OR product_text ILIKE '%donatediscount%', 'gift', if(is_scored, 'scored', 'paint')) AS sort,
        list_any_value([d50, d75, d100][list_position(['Floor', 'Plaster', 'Paint'], product):]) AS stamp,
        date_trunc('month', signed) AS sold_in, if(stamp >= signed, date_trunc('month', stamp), NULL) AS paid_in
    FROM placed_contracts
    WHERE is_open AND signed IS NOT NULL AND own_country IN ('Uganda', 'Kenya') AND (is_scored OR product = 'Paint')
)
SELECT sales.*, month, count(sales_branch) OVER (PARTITION BY cso_id, month, sales_branch) AS votes,
    if(sold_in = month, sort, NULL) AS sold, if(paid_in = month, sort, NULL) AS paid
FROM sales JOIN agent_tenure USING (cso_id)
WHERE month IN (sold_in, paid_in)
