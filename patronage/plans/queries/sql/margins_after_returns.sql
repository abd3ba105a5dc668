-- Each buyer's margin after returns: in total, and as the mean of their repeat days.
SELECT customer_id, sum(kept) AS net_margin_historic, coalesce(avg(kept) FILTER (is_repeat), 0) AS monetary_value
FROM (
    SELECT customer_id, sale_day, sum(margin_amount - coalesce(lost, 0)) AS kept
    FROM sale_lines
    LEFT JOIN (SELECT sale_item_id, sum(margin_lost) AS lost FROM fact_returns GROUP BY 1) USING (sale_item_id)
    GROUP BY customer_id, sale_day
)
JOIN purchase_days USING (customer_id, sale_day)
GROUP BY customer_id
