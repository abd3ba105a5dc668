-- Saved purchase model: r = 0.6, alpha = 70, a = 0.4, b = 3.
SELECT customer_id, frequency, recency_days, customer_age_days,
       CASE WHEN frequency = 0 THEN 1
            ELSE 1 / (1 + 0.4 / (frequency + 2) * pow((70 + customer_age_days) / (70 + recency_days), 0.6 + frequency))
       END AS alive_probability
FROM rfm_summary
