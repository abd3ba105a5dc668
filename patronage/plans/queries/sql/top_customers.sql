SELECT customer_id,
       value_rank::INTEGER AS value_rank,
       coalesce(nullif(full_name, ''), 'Cliente #' || customer_id) AS display_name,
       num_orders, cltv_predicted_12m,
       (100 * alive_probability)::DOUBLE AS alive_pct,
       coalesce(100 * cltv_predicted_12m::DOUBLE / nullif(max(cltv_predicted_12m) OVER (), 0), 0) AS pct_of_leader,
       coalesce(if((SELECT count(*) FROM segment_assign) >= 20, cluster_name, NULL), '—') AS cluster_name
FROM segmented_customers
WHERE value_rank <= 50
