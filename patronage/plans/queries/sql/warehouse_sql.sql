SELECT strftime(sale_day, '%Y-%m') AS year_month, area_type, category_name, signup_year,
       count(*) AS n_lines,
       count(DISTINCT sale_id) AS n_orders,
       count(DISTINCT customer_key) AS n_customers,
       sum(quantity)::BIGINT AS units,
       sum(net_amount)::DECIMAL(20, 2) AS revenue,
       sum(margin_amount)::DECIMAL(20, 2) AS margin
FROM sale_lines
JOIN dim_location USING (location_key)
JOIN dim_product USING (product_key)
JOIN dim_customer USING (customer_key)
WHERE year(sale_day) = 2025 AND isodow(sale_day) >= 6
GROUP BY ALL
