SELECT year(sale_day)::INTEGER AS year,
       count(DISTINCT sale_id) AS n_orders,
       sum(net_amount)::DECIMAL(20, 2) AS revenue,
       sum(margin_amount)::DECIMAL(20, 2) AS margin,
       (round((margin * 100)::BIGINT * 10000 / nullif(revenue * 100, 0)::BIGINT) / 100)::DECIMAL(20, 2) AS margin_pct
FROM sale_lines
GROUP BY 1
