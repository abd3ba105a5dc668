SELECT count(*) AS n_stores,
       sum(revenue)::DECIMAL(20, 2) AS total_revenue,
       sum(margin)::DECIMAL(20, 2) AS total_margin,
       sum(n_orders)::BIGINT AS total_orders,
       coalesce(100 * total_margin::DOUBLE / nullif(total_revenue, 0), 0) AS margin_pct,
       coalesce(total_revenue::DOUBLE / nullif(total_orders, 0), 0) AS avg_ticket,
       avg(latitude) AS center_lat,
       avg(longitude) AS center_lon,
       min(s.margin_pct) AS min_margin_pct,
       max(s.margin_pct) AS max_margin_pct
FROM store_metrics s
HAVING count(*) > 0
