SELECT CASE grouping(category_name, brand_name) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS grain,
       category_name, brand_name,
       sum(quantity)::BIGINT AS units,
       count(DISTINCT customer_id) AS n_customers,
       sum(net_amount)::DECIMAL(20, 2) AS revenue,
       sum(margin_amount)::DECIMAL(20, 2) AS margin,
       coalesce(sum(refunded), 0)::DECIMAL(20, 2) AS refunds,
       coalesce(sum(lost), 0)::DECIMAL(20, 2) AS margin_lost,
       (margin - margin_lost)::DECIMAL(20, 2) AS net_margin
FROM sale_lines
JOIN dim_product USING (product_id)
LEFT JOIN (
    SELECT sale_item_id, sum(refund_amount) AS refunded, sum(margin_lost) AS lost
    FROM fact_returns
    GROUP BY sale_item_id
) USING (sale_item_id)
GROUP BY ROLLUP (category_name, brand_name)
HAVING count(*) > 0
