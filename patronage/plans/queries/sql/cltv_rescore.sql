SELECT customer_id, customer_key, full_name, first_purchase, last_purchase, num_orders, num_units, revenue_total,
       margin_total, avg_order_value,
       coalesce(a.frequency, 0) AS frequency,
       coalesce(a.recency_days, 0) AS recency_days,
       coalesce(a.customer_age_days, 0) AS customer_age_days,
       coalesce(p.expected_purchases_12m, 0)::DECIMAL(10, 4) AS expected_purchases_12m,
       a.alive_probability::DECIMAL(6, 4) AS alive_probability,
       cltv_historic,
       coalesce(v.cltv_predicted_12m, 0)::DECIMAL(20, 2) AS cltv_predicted_12m,
       cltv_simple,
       max(last_purchase) OVER () AS snapshot_date
FROM dim_customer
JOIN customer_history USING (customer_id)
LEFT JOIN alive_scores a USING (customer_id)
LEFT JOIN purchase_forecast p USING (customer_id)
LEFT JOIN cltv_forecast v USING (customer_id)
