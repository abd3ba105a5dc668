SELECT store_id, cluster_id, cluster_name,
       count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT sale_id) AS n_orders,
       sum(net_amount)::DECIMAL(20, 2) AS revenue,
       sum(margin_amount)::DECIMAL(20, 2) AS margin,
       coalesce(100 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY store_id), 0), 0) AS revenue_pct
FROM sale_lines JOIN segmented_customers USING (customer_id)
GROUP BY store_id, cluster_id, cluster_name
