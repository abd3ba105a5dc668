SELECT customer_id, coalesce(sum(expected_spend * in_month / pow(1.01, days / 30)), 0) AS cltv_predicted_12m
FROM (
    SELECT customer_id, days, purchases - lag(purchases, 1, 0) OVER (PARTITION BY customer_id ORDER BY days) AS in_month
    FROM cumulative_purchases
    WHERE days <= 360
)
LEFT JOIN spend_forecast USING (customer_id)
GROUP BY customer_id
