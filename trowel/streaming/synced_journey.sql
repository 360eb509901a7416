-- uses: contracts customer_journey
FROM customer_journey
