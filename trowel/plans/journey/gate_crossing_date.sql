-- uses: journey_payment journey_dates placed_contracts daily_balances
WITH candidates AS (
    SELECT contract_id, [
        [d50, d75, d100][(gate * 4 - 1)::INT],
        (
            SELECT min(paid_on) FROM daily_balances AS paid
            WHERE paid.contract_id = journey_payment.contract_id AND value > 0
                AND balance >= value * gate::DECIMAL(3, 2)
        ),
        last_payment
    ] AS days
    FROM journey_payment NATURAL JOIN journey_dates NATURAL JOIN (SELECT contract_id, value FROM placed_contracts)
    WHERE is_paid
)
SELECT contract_id, list_any_value(days) AS paid_date,
    if(paid_date IS NULL, NULL, ['milestone', 'instalments', 'last_payment'][list_position(days, paid_date)]) AS source
FROM candidates
