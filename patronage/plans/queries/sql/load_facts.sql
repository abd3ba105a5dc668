SELECT count(*) AS n_lines,
       (SELECT count(*) FROM fact_returns) AS n_returns,
       (SELECT count(*) FROM src_sale_item) - count(*) AS n_lines_rejected,
       (SELECT count(*) FROM src_return_item) - (SELECT count(*) FROM fact_returns) AS n_returns_rejected,
       sum(net_amount)::DECIMAL(20, 2) AS total_revenue,
       sum(margin_amount)::DECIMAL(20, 2) AS total_margin,
       count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT sale_id) AS total_orders
FROM sale_lines
