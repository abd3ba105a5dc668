SELECT strftime(sale_day, '%Y-%m') AS year_month,
       count(DISTINCT sale_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers,
       sum(net_amount)::DECIMAL(20, 2) AS revenue,
       sum(margin_amount)::DECIMAL(20, 2) AS margin,
       count(*) FILTER (is_returned) AS items_returned,
       count(*) AS items_total,
       (round((margin * 100)::BIGINT * 10000 / nullif(revenue * 100, 0)::BIGINT) / 100)::DECIMAL(20, 2) AS margin_pct,
       (round(10000 * items_returned / items_total) / 100)::DECIMAL(20, 2) AS return_rate_pct
FROM sale_lines
GROUP BY 1
