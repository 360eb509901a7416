SELECT paid.id AS instalment_id, sold.id AS contract_id, date_paid_c AS paid_on,
    ifnull(installment_amount_c, 0)::DECIMAL(20, 4) AS amount
FROM instalments AS paid, payment_plans AS agreed, contracts AS sold
WHERE paid.payment_c = agreed.id AND agreed.opportunity_c = sold.id
    AND NOT (paid._fivetran_deleted OR agreed._fivetran_deleted OR sold._fivetran_deleted)
    AND (paid.is_deleted OR agreed.is_deleted OR status_c = 'Refunded') IS NOT TRUE
