-- uses: placed_contracts
SELECT product_text, product, count(*) AS contracts FROM placed_contracts WHERE is_live GROUP BY ALL
