SELECT string_agg(store_name, ', ' ORDER BY revenue_rank) FILTER (revenue_rank <= 3) AS top_store_names,
       (sum(revenue) FILTER (revenue_rank <= 3))::DECIMAL(20, 2) AS top_revenue,
       sum(revenue)::DECIMAL(20, 2) AS total_revenue,
       coalesce(100 * top_revenue::DOUBLE / nullif(total_revenue, 0), 0) AS top_pct,
       first(store_name ORDER BY margin_pct DESC, store_id) AS best_store_name,
       max(margin_pct) AS best_margin_pct,
       first(store_name ORDER BY margin_pct, store_id) AS worst_store_name,
       min(margin_pct) AS worst_margin_pct,
       (best_margin_pct - worst_margin_pct)::DECIMAL(20, 2) AS margin_gap
FROM store_ranking
HAVING count(*) > 0
