SELECT sale_id, customer_id, n_lines, units,
       strftime(order_date, '%Y-%m-%d') AS date_text,
       translate(format('{:,.2f} €', round(amount, 2)::DOUBLE), ',.', '.,') AS amount_text,
       translate(format('{:,.2f} €', round(margin, 2)::DOUBLE), ',.', '.,') AS margin_text,
       CASE WHEN has_return THEN 'Sí' ELSE '—' END AS return_text
FROM customer_orders
