SELECT customer_id,
       coalesce((num_orders - avg(num_orders) OVER ())
                / nullif(stddev_pop(num_orders) OVER (), 0), 0) AS z_num_orders,
       coalesce((num_units - avg(num_units) OVER ())
                / nullif(stddev_pop(num_units) OVER (), 0), 0) AS z_num_units,
       coalesce((revenue_total - avg(revenue_total) OVER ())
                / nullif(stddev_pop(revenue_total) OVER (), 0), 0) AS z_revenue_total,
       coalesce((margin_total - avg(margin_total) OVER ())
                / nullif(stddev_pop(margin_total) OVER (), 0), 0) AS z_margin_total,
       coalesce((avg_order_value - avg(avg_order_value) OVER ())
                / nullif(stddev_pop(avg_order_value) OVER (), 0), 0) AS z_avg_order_value,
       coalesce((alive_probability - avg(alive_probability) OVER ())
                / nullif(stddev_pop(alive_probability) OVER (), 0), 0) AS z_alive_probability,
       coalesce((expected_purchases_12m - avg(expected_purchases_12m) OVER ())
                / nullif(stddev_pop(expected_purchases_12m) OVER (), 0), 0) AS z_expected_purchases_12m,
       coalesce((cltv_predicted_12m - avg(cltv_predicted_12m) OVER ())
                / nullif(stddev_pop(cltv_predicted_12m) OVER (), 0), 0) AS z_cltv_predicted_12m
FROM cltv_rescore
WHERE num_orders > 0
