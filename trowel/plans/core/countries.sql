SELECT * FROM (
    VALUES ('Rwanda', 'RWF', 25000, 5), ('Uganda', 'UGX', 62500, 9), ('Kenya', 'KES', 2500, 7)
) AS rules (country, currency, bar, establishment)
