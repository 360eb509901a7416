-- uses: seller_money_days
FROM seller_money_days WHERE day <= DATE '2026-09-17'
