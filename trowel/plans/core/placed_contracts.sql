-- uses: location_places
WITH renamed AS (
    SELECT *, id AS contract_id, country_c AS own_country,
        signed_by_employee_c AS cso_id, franchisee_mason_building_the_asset_c AS mason_id,
        ifnull(product_interest_c, new_product_interest_c) AS product_text,
        ifnull(total_square_meters_c, 0)::DECIMAL(20, 4) AS area,
        ifnull(total_payment_amount_c, 0)::DECIMAL(20, 4) AS value,
        ifnull(total_cash_paid_c, 0)::DECIMAL(20, 4) AS cash_paid,
        customer_signed_date_c AS signed, date_associated_project_completed_c AS completed,
        date_50_of_total_payment_is_made_c AS d50, seventyfive_payment_made_c AS d75,
        date_100_of_total_payment_is_made_c AS d100,
        CASE
            WHEN product_text ILIKE '%repair%'
                OR product_text IN ('Rescreed', 'Masking', 'Recompacting', 'Premium Redo') THEN 'Repair'
            WHEN product_text ILIKE '%paint%' THEN 'Paint'
            WHEN product_text ILIKE '%plaster%' THEN 'Plaster'
            WHEN product_text ILIKE '%floor%'
                OR product_text IN ('Cluster', 'Franchise', 'Loan contract', 'Pro Bono') THEN 'Floor'
            WHEN product_text ILIKE '%house%' THEN 'House'
            ELSE if(product_text IS NULL, 'Unknown', 'Other')
        END AS product
    FROM contracts
)
SELECT *,
    _fivetran_deleted IS FALSE AS is_live,
    is_live AND (stage_name NOT IN ('Closed Lost', 'Houses meet criteria')) IS TRUE AS is_open,
    is_open AND (signed >= DATE '2024-01-01') IS TRUE AS is_master,
    (phase_c = '1') IS TRUE AS is_job,
    (record_type = 'Contractor') IS TRUE AS is_contractor,
    (country IN ('Rwanda', 'Uganda', 'Kenya')) IS TRUE AS in_operation,
    product IN ('Floor', 'Plaster') AS is_scored,
    if(product = 'Floor', area, area * 0.333) AS sqme,
    if(product = 'Floor' AND d50 IS NOT NULL, d50, d100) AS gate_stamp,
    if(gate_stamp < signed, NULL, gate_stamp) AS collected
FROM renamed LEFT JOIN location_places ON location_id = umudugudu_c
