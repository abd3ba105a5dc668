SELECT user_id,
       (count(*) - 1)::INTEGER AS frequency,
       (max(event_day) - min(event_day))::INTEGER AS recency_days,
       (max(max(event_day)) OVER () - min(event_day))::INTEGER AS customer_age_days,
       coalesce(avg(spent) FILTER (day_no > 1), 0) AS monetary_value,
       max(max(event_day)) OVER () AS snapshot_date
FROM (
    SELECT user_id, ts::DATE AS event_day, sum(CASE WHEN isfinite(value) THEN value ELSE 0 END) AS spent,
           row_number() OVER (PARTITION BY user_id ORDER BY ts::DATE) AS day_no
    FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, ts::DATE
)
GROUP BY user_id
