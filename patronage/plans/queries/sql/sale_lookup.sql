SELECT sale_item_id, sale_id, l.customer_key, l.product_key, l.location_key, l.sale_timestamp, quantity, net_amount,
       count(return_id) AS n_returns,
       coalesce(sum(quantity_returned), 0)::BIGINT AS units_returned,
       coalesce(sum(refund_amount), 0)::DECIMAL(20, 2) AS refunds
FROM fact_sales l
LEFT JOIN fact_returns USING (sale_item_id)
WHERE sale_id IN (
    SELECT sale_id
    FROM fact_returns r JOIN fact_sales USING (sale_item_id)
    QUALIFY dense_rank() OVER (ORDER BY r.date_key DESC) <= 7
)
GROUP BY ALL
