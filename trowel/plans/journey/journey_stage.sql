-- uses: journey_dates journey_payment
WITH facts AS (
    SELECT *, track = 'floor' AS on_floor, track = 'wall' AS on_wall,
        ['Failed', 'Redo', 'Repair minor issues'] AS failures,
        compaction_evaluation_results_c AS ground, screed_evaluation_results_c AS surface,
        prior_paint_varnish_evaluation_result_c AS coat
    FROM journey_dates JOIN journey_payment USING (contract_id) JOIN contracts ON id = contract_id
)
-- The conditions stand in the same order as the letters.
SELECT contract_id, 'QNMLPKJIHGFDCBAO'[list_position([
    stage_name = 'Closed Lost',
    track = 'repair' AND completed >= created,
    track = 'repair',
    completed IS NOT NULL,
    final_floor_evaluation_result_c = 'Pass',
    ifnull(varnish, paint) IS NOT NULL,
    on_floor AND surface = 'Pass' OR on_wall AND coat = 'Pass',
    on_floor AND ground = 'Pass' AND list_contains(failures, surface) OR on_wall AND list_contains(failures, coat),
    on_floor AND ground = 'Pass' OR on_wall AND coat IS NOT NULL,
    on_floor AND ifnull(insecticide, termite) IS NOT NULL AND list_contains(failures, ground),
    on_floor AND started IS NOT NULL OR on_wall AND list_count([construction, first_timesheet, first_plaster_eval]) > 0,
    is_paid AND materials_available_c,
    is_paid,
    year(signed) >= 2026,
    signed IS NOT NULL,
    TRUE
], TRUE)] AS stage_code
FROM facts
