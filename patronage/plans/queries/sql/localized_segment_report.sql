SELECT cluster_id, cluster_name,
       replace(format('{:,}', n_customers), ',', '.') AS customers_text,
       replace(avg_orders::VARCHAR, '.', ',') AS avg_orders_text,
       replace(round(avg_alive, 2)::VARCHAR, '.', ',') AS avg_alive_text,
       replace(format('{:,} €', avg_revenue::BIGINT), ',', '.') AS avg_revenue_text,
       replace(format('{:,} €', avg_margin::BIGINT), ',', '.') AS avg_margin_text,
       replace(format('{:,} €', avg_cltv_12m::BIGINT), ',', '.') AS avg_cltv_12m_text,
       replace(format('{:,} €', total_cltv_12m::BIGINT), ',', '.') AS total_cltv_12m_text,
       replace(format('{:,} €', total_margin::BIGINT), ',', '.') AS total_margin_text
FROM segment_summary
