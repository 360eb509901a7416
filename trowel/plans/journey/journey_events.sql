-- uses: journey_dates gate_crossing_date placed_contracts
FROM (
    SELECT contract_id, unnest(range(1, 8)) AS step_no,
        unnest(['Signed', 'Paid', 'Materials ready', 'Started', 'Delivered', 'Completed', 'Lost']) AS step,
        unnest([
            signed, paid_date, materials, started, ifnull(varnish, paint), completed,
            if(stage_name = 'Closed Lost', close_date, NULL)
        ]) AS event_date,
        country
    FROM journey_dates
    NATURAL JOIN (SELECT contract_id, country, stage_name, close_date FROM placed_contracts)
    NATURAL LEFT JOIN gate_crossing_date
)
WHERE event_date <= DATE '2026-09-17'
