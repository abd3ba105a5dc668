-- Each buyer's summary up to a year before the last sale, and their purchase days since.
SELECT customer_id, cutoff_date,
       count(known) - 1 AS frequency,
       max(known) - min(known) AS recency_days,
       cutoff_date - min(known) AS customer_age_days,
       count(*) - count(known) AS actual_purchases
FROM (
    SELECT customer_id, max(sale_day) OVER () - 365 AS cutoff_date,
           CASE WHEN sale_day <= cutoff_date THEN sale_day END AS known
    FROM purchase_days
)
GROUP BY customer_id, cutoff_date
HAVING count(known) > 0
