-- uses: journey_stage journey_dates journey_payment
SELECT contract_id, stage_code,
    list_any_value(CASE
        WHEN stage_code = 'O' THEN [created]
        WHEN stage_code IN ('A', 'B') THEN [last_payment, deposit, signed]
        WHEN stage_code IN ('C', 'D')
            THEN [if(stage_code = 'D', materials, NULL), if(track = 'wall', d100, d50), last_payment, signed]
        WHEN stage_code = 'F' THEN [started]
        WHEN stage_code = 'G' THEN [compaction, insecticide, termite]
        WHEN stage_code = 'H' THEN [if(track = 'wall', started, compaction), d100, signed]
        WHEN stage_code IN ('I', 'J') THEN [if(track = 'wall', first_plaster_eval, screed), d100, signed]
        WHEN stage_code = 'K' THEN [varnish, paint]
        WHEN stage_code IN ('L', 'N') THEN [completed]
        WHEN stage_code = 'M' THEN [deposit, signed, created]
        WHEN stage_code = 'P' THEN [final_eval]
        WHEN stage_code = 'Q' THEN [close_date]
    END) AS anchor_date,
    if(anchor_date > DATE '2026-09-17', 0, DATE '2026-09-17' - anchor_date) AS days_in_stage
FROM journey_stage NATURAL JOIN journey_dates NATURAL JOIN journey_payment JOIN contracts ON id = contract_id
