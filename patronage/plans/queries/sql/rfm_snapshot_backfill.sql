SELECT snapshot_date, customer_id,
       (count(*) - 1)::INTEGER AS frequency,
       (max(sale_day) - min(sale_day))::INTEGER AS recency_days,
       (snapshot_date - min(sale_day))::INTEGER AS customer_age_days,
       coalesce(avg(spent) FILTER (is_repeat), 0) AS monetary_value,
       CASE WHEN frequency = 0 THEN 1
            ELSE 1 / (1 + 0.4 / (frequency + 2) * pow((70 + customer_age_days) / (70 + recency_days), 0.6 + frequency))
       END AS alive_probability
FROM purchase_days
JOIN (SELECT DISTINCT make_date(year(sale_day), 12, 31) AS snapshot_date FROM purchase_days)
    ON sale_day <= snapshot_date
GROUP BY snapshot_date, customer_id
