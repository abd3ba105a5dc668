-- What the purchase and spend models are fitted to.
SELECT customer_id, frequency, recency_days, customer_age_days, capped_value, signup_year
FROM rfm_summary
JOIN rfm_spend_cap USING (customer_id)
JOIN dim_customer USING (customer_id)
