-- uses: placed_contracts
SELECT contract_id, country, district, territory, branch, unit, product, is_job, is_contractor, sqme::DOUBLE AS sqme,
    value::DOUBLE AS value, signed, collected, ifnull(collected, signed) AS buildable, completed, cso_id,
    seller.name AS cso_name, boss.name AS supervisor_name, mason_id, builder.name AS mason_name,
    associated_project_status, build_on_time
FROM placed_contracts
LEFT JOIN people AS seller ON seller.id = cso_id
LEFT JOIN people AS boss ON boss.id = seller.employee_s_supervisor_c
LEFT JOIN people AS builder ON builder.id = mason_id
WHERE is_master
