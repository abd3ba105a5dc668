-- The scatter plot data without its coordinates.
SELECT customer_id, full_name, cluster_name, count(*) OVER (PARTITION BY cluster_name) AS segment_size, num_orders,
       cltv_predicted_12m
FROM segmented_customers
WHERE num_orders > 0
