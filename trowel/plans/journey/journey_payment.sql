-- uses: placed_contracts journey_dates
SELECT contract_id, lower(product) AS product_family,
    ifnull(MAP {'Repair': 'repair', 'Plaster': 'wall', 'Paint': 'wall'}[product], 'floor') AS track,
    (type_c IN ('Demonstration', 'Demonstrations Floor')) IS TRUE AS is_demo,
    signed IS NOT NULL
        AND (regexp_matches(product_text, 'donate ?discount', 'i') OR length(product_text) > 0
            AND value <= 0) IS TRUE AS is_free,
    if(value = 0, 0, cash_paid::DOUBLE / value::DOUBLE) AS pct_paid,
    if(value > cash_paid, value - cash_paid, 0)::DOUBLE AS outstanding_amount,
    cash_paid = 0 AS is_zero_paid,
    if(track <> 'wall', 0.5, if(country = 'Rwanda' OR product_text ILIKE 'paint%', 1, 0.75))::DOUBLE AS gate,
    is_demo OR is_free OR round(pct_paid, 12) >= gate AS is_paid
FROM placed_contracts SEMI JOIN journey_dates USING (contract_id)
