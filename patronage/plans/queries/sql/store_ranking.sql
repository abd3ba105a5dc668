SELECT store_id, store_name,
       row_number() OVER (ORDER BY revenue DESC, store_id) AS revenue_rank,
       revenue, margin_pct, n_orders,
       coalesce(100 * revenue::DOUBLE / nullif(max(revenue) OVER (), 0), 0) AS pct_of_leader,
       12 + 26 * revenue::DOUBLE / coalesce(nullif(max(revenue) OVER (), 0), 1) AS marker_size,
       CASE WHEN margin_pct >= 35 THEN 'high' WHEN margin_pct >= 25 THEN 'medium' ELSE 'low' END AS margin_band
FROM store_metrics
