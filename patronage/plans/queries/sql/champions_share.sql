SELECT count(*) FILTER (cluster_name = 'Champions') AS n_champions,
       count(*) - n_champions AS n_rest,
       coalesce(sum(cltv_predicted_12m) FILTER (cluster_name = 'Champions'), 0)::DECIMAL(20, 2) AS champions_cltv,
       coalesce(sum(cltv_predicted_12m), 0)::DECIMAL(20, 2) AS total_cltv,
       coalesce(100 * n_champions / nullif(count(*), 0), 0) AS base_pct,
       coalesce(100 * champions_cltv::DOUBLE / nullif(total_cltv, 0), 0) AS cltv_pct,
       100 - cltv_pct AS rest_cltv_pct
FROM segmented_customers
