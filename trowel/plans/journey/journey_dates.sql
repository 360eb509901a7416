-- uses: placed_contracts
WITH typed AS (
    SELECT contract_id, signed, created_date::DATE AS created, product, ifnull(signed, DATE '-infinity') AS earliest,
        completed, date_materials_confirmed_c AS materials, compaction_evaluation_date_c AS compaction,
        max_screed_evaluation_date_c AS screed, varnish_movement_date_c AS varnish,
        plaster_paint_movement_date_c AS paint,
        final_evaluation_date_c AS final_eval, dp_date_c AS deposit, last_payment_date_c AS last_payment, d50, d75,
        d100,
        insecticide_movement_date_c AS insecticide, anti_termite_movement_date_c AS termite,
        actual_construction_start_date_c AS construction
    FROM placed_contracts
    WHERE is_live AND year(ifnull(signed, created_date)) >= 2024
),
cleaned AS (
    SELECT contract_id, signed, created, product,
        list_filter(
            [COLUMNS('^(completed|materials|compaction|screed|varnish|paint|final_eval)$')],
            lambda day: day <= DATE '2026-09-17'
        )[1],
        list_filter(
            [COLUMNS('^(deposit|last_payment|d50|d75|d100|insecticide|termite|construction)$')],
            lambda day: day BETWEEN earliest AND DATE '2026-09-17'
        )[1],
        (
            SELECT min(start_date) FROM timesheets
            WHERE opportunity_id = contract_id AND (is_deleted OR fivetran_deleted) IS NOT TRUE
                AND start_date BETWEEN earliest AND DATE '2026-09-17'
        ) AS first_timesheet,
        (
            SELECT min(date_c) FROM inspections
            WHERE opportunity_name_c = contract_id AND (is_deleted OR _fivetran_deleted) IS NOT TRUE
                AND record_type IN ('Prior Paint Evaluation', 'Mud plaster evaluation', 'Final plaster evaluation')
                AND date_c BETWEEN earliest AND DATE '2026-09-17'
        ) AS first_plaster_eval
    FROM typed
)
SELECT * EXCLUDE (product),
    list_min([
        construction, insecticide, termite, first_timesheet,
        if(product IN ('Plaster', 'Paint'), first_plaster_eval, NULL)
    ]) AS started
FROM cleaned
