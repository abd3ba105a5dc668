SELECT sale_item_id, sale_id, customer_id, sale_timestamp, quantity, net_amount, margin_amount
FROM sale_lines
WHERE sale_day BETWEEN DATE '2024-11-15' AND DATE '2025-02-14'
