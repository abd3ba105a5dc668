-- Saved spend model: p = 6, q = 3.5, v = 20.
SELECT customer_id, frequency, capped_value,
       6 * (20 + frequency * capped_value) / (6 * frequency + 2.5) AS expected_spend
FROM rfm_summary JOIN rfm_spend_cap USING (customer_id)
WHERE frequency > 0 AND capped_value > 0
