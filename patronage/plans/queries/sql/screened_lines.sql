-- Every source line with its keys and amounts, and the first load rule that it breaks.
SELECT i.sale_item_id, i.sale_id, i.product_id, i.quantity, i.unit_price, i.offer_id,
       s.customer_id, s.store_id, s.sale_date AS sale_timestamp,
       c.customer_key, p.product_key, l.location_key, p.unit_cost,
       coalesce(i.subtotal, i.quantity * i.unit_price::DECIMAL(20, 2))::DECIMAL(20, 2) AS net_amount,
       CASE WHEN coalesce(i.quantity, 0) <= 0 THEN 'quantity'
            WHEN i.unit_price IS NULL THEN 'unit_price'
            WHEN s.sale_id IS NULL THEN 'sale'
            WHEN coalesce(year(s.sale_date), 0) NOT BETWEEN 2019 AND 2026 THEN 'date'
            WHEN c.customer_key IS NULL THEN 'customer'
            WHEN p.product_key IS NULL THEN 'product'
            WHEN l.location_key IS NULL THEN 'store'
       END AS reason
FROM src_sale_item i
LEFT JOIN src_sale s ON s.sale_id = i.sale_id
LEFT JOIN dim_customer c ON c.customer_id = s.customer_id
LEFT JOIN dim_product p ON p.product_id = i.product_id
LEFT JOIN dim_location l ON l.store_id = s.store_id
