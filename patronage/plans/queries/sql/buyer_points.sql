-- The standardised features of each buyer as one list.
SELECT customer_id,
       [z_num_orders, z_num_units, z_revenue_total, z_margin_total, z_avg_order_value, z_alive_probability,
        z_expected_purchases_12m, z_cltv_predicted_12m] AS point
FROM segment_features
