SELECT count(*) AS n_customers,
       count(*) FILTER (alive_probability > 0.5) AS n_active,
       coalesce(sum(cltv_historic), 0)::DECIMAL(20, 2) AS total_historic,
       coalesce(sum(cltv_predicted_12m), 0)::DECIMAL(20, 2) AS total_predicted,
       avg(cltv_predicted_12m) AS mean_predicted,
       100 * avg(alive_probability) AS mean_alive_pct,
       100 * avg((frequency > 0)::INTEGER) AS repeater_pct
FROM cltv_rescore
