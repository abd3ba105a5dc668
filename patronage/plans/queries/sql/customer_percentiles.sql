SELECT customer_id, metric, metric_value,
       100 * (rank() OVER (PARTITION BY metric ORDER BY metric_value) - 1) / n_customers AS percentile,
       CASE WHEN percentile < 33 THEN 'low' WHEN percentile < 66 THEN 'medium' ELSE 'high' END AS band
FROM (
    SELECT customer_id,
           count(*) OVER () AS n_customers,
           unnest(['cltv_historic', 'cltv_predicted_12m', 'num_orders', 'avg_order_value', 'num_units']) AS metric,
           unnest([cltv_historic, cltv_predicted_12m, num_orders, avg_order_value, num_units])::DOUBLE AS metric_value
    FROM cltv_rescore
)
WHERE metric_value IS NOT NULL
QUALIFY min(metric_value) OVER (PARTITION BY metric) < max(metric_value) OVER (PARTITION BY metric)
