SELECT customer_id, purchases AS expected_purchases_12m
FROM cumulative_purchases
WHERE days = 365
