-- Every customer of the mart with their saved segment and their rank by predicted value.
SELECT c.*, cluster_id, cluster_name, row_number() OVER (ORDER BY cltv_predicted_12m DESC, customer_id) AS value_rank
FROM cltv_rescore c
LEFT JOIN segment_assign USING (customer_id)
LEFT JOIN segment_profiles USING (cluster_id)
