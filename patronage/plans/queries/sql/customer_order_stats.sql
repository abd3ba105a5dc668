SELECT customer_id, count(*) AS n_orders, sum(amount)::DECIMAL(20, 2) AS total_spent, avg(amount) AS avg_ticket,
       count(*) FILTER (has_return) AS orders_with_return
FROM customer_orders
GROUP BY customer_id
