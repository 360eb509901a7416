SELECT sheet.*, ifnull(amount_of_payment, 0)::DECIMAL(20, 4) AS amount,
    CASE
        WHEN country = 'Rwanda' THEN territory
        WHEN trim(branch_c, ' ') <> '' THEN trim(branch_c, ' ')
        ELSE district
    END AS unit
FROM timesheets AS sheet LEFT JOIN locations ON locations.id = location_id
