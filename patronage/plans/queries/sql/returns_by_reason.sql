SELECT strftime(return_timestamp, '%Y-%m') AS year_month,
       return_reason,
       count(*) AS n_returns,
       count(DISTINCT customer_key) AS n_customers,
       sum(quantity_returned)::BIGINT AS units,
       sum(refund_amount)::DECIMAL(20, 2) AS refunds,
       sum(margin_lost)::DECIMAL(20, 2) AS margin_lost,
       avg(days_to_return) AS mean_days,
       median(days_to_return::DOUBLE) AS median_days
FROM fact_returns
GROUP BY 1, 2
