SELECT sale_item_id,
       row_number() OVER (ORDER BY sale_timestamp, sale_item_id) AS sale_item_key,
       sale_id, customer_key, product_key, location_key,
       strftime(sale_day, '%Y%m%d')::INTEGER AS date_key,
       sale_timestamp, quantity, unit_price, unit_cost,
       net_amount AS gross_amount,
       0::DECIMAL(20, 2) AS discount_amount,
       net_amount, cost_amount, margin_amount,
       offer_id IS NOT NULL AS has_discount,
       is_returned
FROM sale_lines
