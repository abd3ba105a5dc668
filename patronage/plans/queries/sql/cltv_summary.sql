SELECT count(*) AS n_customers,
       count(*) FILTER (num_orders >= 2) AS n_repeaters,
       (round((sum(alive_probability) * 10000)::BIGINT / (10 * count(alive_probability))) / 1000)::DECIMAL(6, 3)
           AS avg_alive,
       round(sum(cltv_historic))::DECIMAL(20, 0) AS total_historic,
       round(sum(cltv_predicted_12m))::DECIMAL(20, 0) AS total_predicted,
       (round((sum(cltv_predicted_12m) * 100)::BIGINT / count(*)) / 100)::DECIMAL(20, 2) AS avg_predicted
FROM cltv_rescore
