SELECT *,
       100 * n_active / cohort_size AS retention_pct,
       (sum(margin) OVER (PARTITION BY signup_month ORDER BY month_offset))::DOUBLE / cohort_size
           AS cum_margin_per_customer
FROM (
    SELECT signup_month,
           date_diff('month', signup_date, sale_day)::INTEGER AS month_offset,
           cohort_size,
           count(DISTINCT customer_id) AS n_active,
           sum(net_amount)::DECIMAL(20, 2) AS revenue,
           sum(margin_amount)::DECIMAL(20, 2) AS margin
    FROM (SELECT *, count(*) OVER (PARTITION BY signup_month) AS cohort_size FROM dim_customer)
    JOIN sale_lines USING (customer_id)
    GROUP BY ALL
)
