SELECT * FROM customer_orders SEMI JOIN top_customers USING (customer_id)
