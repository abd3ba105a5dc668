SELECT customer_id, monetary_value,
       quantile_cont(monetary_value, 0.999) OVER () AS spend_cap,
       least(monetary_value, spend_cap) AS capped_value
FROM rfm_summary
