-- uses: synced_contracts
SELECT id, change_id, stage_name, umudugudu_c, signed_by_employee_c, total_payment_amount_c, total_cash_paid_c,
    date_associated_project_completed_c, _fivetran_deleted, synced_at
FROM synced_contracts
