SELECT sale_id, customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY sale_timestamp DESC, sale_id) AS order_no,
       sale_day AS order_date,
       count(*) AS n_lines,
       sum(quantity)::BIGINT AS units,
       sum(net_amount)::DECIMAL(20, 2) AS amount,
       sum(margin_amount)::DECIMAL(20, 2) AS margin,
       bool_or(is_returned) AS has_return
FROM sale_lines
GROUP BY sale_id, customer_id, sale_timestamp, sale_day
