SELECT customer_id,
       min(sale_day) AS first_purchase,
       max(sale_day) AS last_purchase,
       count(DISTINCT sale_id) AS num_orders,
       coalesce(sum(quantity), 0)::BIGINT AS num_units,
       coalesce(sum(net_amount), 0)::DECIMAL(20, 2) AS revenue_total,
       coalesce(sum(margin_amount), 0)::DECIMAL(20, 2) AS margin_total,
       (round((sum(net_amount) * 100)::BIGINT / count(sale_id)) / 100)::DECIMAL(20, 2) AS avg_order_value,
       margin_total AS cltv_historic,
       coalesce(avg_order_value * num_orders, 0)::DECIMAL(20, 2) AS cltv_simple
FROM dim_customer LEFT JOIN sale_lines USING (customer_id)
GROUP BY customer_id
