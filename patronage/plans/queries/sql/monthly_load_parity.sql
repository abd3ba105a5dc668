SELECT coalesce(strftime(sale_timestamp, '%Y-%m'), 'unknown') AS year_month,
       count(*) AS n_staged,
       count(*) FILTER (reason IS NULL) AS n_loaded,
       coalesce(sum(net_amount), 0)::DECIMAL(20, 2) AS staged_net,
       coalesce(sum(net_amount) FILTER (reason IS NULL), 0)::DECIMAL(20, 2) AS loaded_net,
       n_loaded >= n_staged AS passed
FROM screened_lines
GROUP BY 1
