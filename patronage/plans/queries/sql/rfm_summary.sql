SELECT customer_id,
       (count(*) - 1)::INTEGER AS frequency,
       (max(sale_day) - min(sale_day))::INTEGER AS recency_days,
       (max(max(sale_day)) OVER () - min(sale_day))::INTEGER AS customer_age_days,
       coalesce(avg(spent) FILTER (is_repeat), 0) AS monetary_value,
       max(max(sale_day)) OVER () AS snapshot_date
FROM purchase_days
GROUP BY customer_id
