-- What each buyer spent on each day.
SELECT customer_id, sale_day, sum(net_amount) AS spent,
       sale_day > min(sale_day) OVER (PARTITION BY customer_id) AS is_repeat
FROM sale_lines
GROUP BY customer_id, sale_day
