SELECT r.return_id,
       row_number() OVER (ORDER BY r.return_date, r.return_id) AS return_key,
       sale_item_id, sale_item_key, customer_key, product_key, location_key,
       strftime(r.return_date, '%Y%m%d')::INTEGER AS date_key,
       r.return_date AS return_timestamp,
       sale_timestamp,
       greatest(date_sub('day', sale_timestamp, r.return_date), 0)::INTEGER AS days_to_return,
       why.reason AS return_reason,
       r.quantity AS quantity_returned,
       (round((net_amount * 100)::HUGEINT * r.quantity / f.quantity) / 100)::DECIMAL(20, 2) AS refund_amount,
       (round((cost_amount * 100)::HUGEINT * r.quantity / f.quantity) / 100)::DECIMAL(20, 2) AS cost_recovered,
       (round((margin_amount * 100)::HUGEINT * r.quantity / f.quantity) / 100)::DECIMAL(20, 2) AS margin_lost
FROM src_return_item r
JOIN fact_sales f USING (sale_item_id)
LEFT JOIN src_return_reason why USING (reason_id)
WHERE r.quantity > 0 AND year(r.return_date) BETWEEN 2019 AND 2026
