SELECT customer_id,
       least(greatest(1 - recency_days / greatest(customer_age_days, 1), 0.05), 0.95) AS alive_probability,
       365 * frequency / greatest(customer_age_days, 1) AS expected_purchases_12m,
       greatest(capped_value, 0) * expected_purchases_12m AS cltv_predicted_12m
FROM rfm_summary JOIN rfm_spend_cap USING (customer_id)
