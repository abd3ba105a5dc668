-- Exact distinct customers and orders by month, by year and overall.
SELECT period, count(*) AS n_lines, count(DISTINCT customer_id) AS customers, count(DISTINCT sale_id) AS orders
FROM (SELECT *, unnest([strftime(sale_day, '%Y-%m'), strftime(sale_day, '%Y'), 'all']) AS period FROM sale_lines)
GROUP BY period
