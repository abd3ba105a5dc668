SELECT (SELECT count(*) FROM dim_customer) AS total_customers,
       count(*) AS total_lines,
       count(DISTINCT sale_id) AS total_orders,
       coalesce(sum(net_amount), 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(sum(margin_amount), 0)::DECIMAL(20, 2) AS total_margin,
       (SELECT coalesce(sum(r.refund_amount), 0) FROM fact_returns r)::DECIMAL(20, 2) AS total_refunds,
       (SELECT coalesce(sum(r.margin_lost), 0) FROM fact_returns r)::DECIMAL(20, 2) AS margin_lost,
       coalesce(100 * total_margin::DOUBLE / nullif(total_revenue, 0), 0) AS margin_pct
FROM sale_lines
