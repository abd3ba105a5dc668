SELECT * REPLACE (latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude),
       (round((margin * 100)::BIGINT * 10000 / (coalesce(nullif(revenue, 0), 1) * 100)::BIGINT) / 100)::DECIMAL(20, 2)
           AS margin_pct,
       (round(10000 * n_returned / greatest(n_lines, 1)) / 100)::DECIMAL(20, 2) AS return_rate_pct,
       (round((revenue * 100)::BIGINT / greatest(n_orders, 1)) / 100)::DECIMAL(20, 2) AS avg_ticket
FROM (
    SELECT s.*,
           coalesce(sum(net_amount), 0)::DECIMAL(20, 2) AS revenue,
           coalesce(sum(margin_amount), 0)::DECIMAL(20, 2) AS margin,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           count(DISTINCT sale_id) AS n_orders,
           count(DISTINCT customer_id) AS n_customers,
           count(*) FILTER (is_returned) AS n_returned,
           count(sale_item_id) AS n_lines
    FROM dim_location s LEFT JOIN sale_lines USING (store_id)
    WHERE latitude + longitude IS NOT NULL
    GROUP BY ALL
)
