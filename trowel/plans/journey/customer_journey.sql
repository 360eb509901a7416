-- uses: placed_contracts journey_dates journey_payment journey_age journey_cleanup
WITH stages (codes, stage_class, queue_owner, simple_bucket, current_bucket) AS (
    VALUES ('O', 'promised', 'none', NULL, NULL), ('A', 'backlog', 'DOL_campaign', 1, 1),
        ('B', 'collecting', 'DOL', 2, 3),
        ('C', 'ready_to_build', 'branch_ops', 3, 4), ('D', 'ready_to_build', 'branch_ops', 4, 5),
        ('FH', 'building', 'TL', 5, 6), ('GI', 'building', 'QA', 5, 6), ('J', 'finishing', 'TL', 5, 6),
        ('K', 'finishing', 'TL', 6, 7), ('M', 'repairs', 'TL', NULL, NULL), ('LN', 'terminal', 'none', NULL, 8),
        ('PQ', 'terminal', 'none', NULL, NULL)
)
SELECT contract_id, customer_name, ifnull(customer_phone, customer_mobile_phone) AS customer_phone,
    (SELECT name FROM people WHERE people.id = cso_id) AS cso_name, country, sales_branch AS branch, district,
        territory,
    track, product_family, is_demo, is_free, pct_paid, outstanding_amount, is_zero_paid, round(sqme, 1)::DOUBLE AS sqme,
    dates.signed, started, dates.completed, stage_code, stage_class, queue_owner,
    simple_bucket::BIGINT AS simple_bucket,
    if(contains('CFGHIJKP', stage_code) AND year(dates.signed) < 2026, 2, current_bucket)::BIGINT AS app_bucket,
    days_in_stage, cleanup_reason
FROM journey_dates AS dates
JOIN placed_contracts USING (contract_id)
JOIN journey_payment USING (contract_id)
JOIN journey_age USING (contract_id)
LEFT JOIN journey_cleanup USING (contract_id, stage_code)
JOIN stages ON contains(codes, stage_code)
